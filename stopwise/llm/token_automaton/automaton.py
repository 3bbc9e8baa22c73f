"""The compiled BPE automaton: loading, validation and word tokenization."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from stopwise.llm.token_automaton.construction import (
    NO_TOKEN,
    START,
    LabelMatcher,
    Transitions,
    compile_merges,
)

# The tables are broadcast to every executor, and grow quadratically with the vocabulary size.
MAX_FILE_BYTES = 64 << 20
MAX_TOKENS = 300_000

# Bytes that a tokenizer file stores unescaped. The others are mapped to code points from 256 up.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Settings that a tokenizer file must have to describe plain byte-level BPE.
_REQUIRED_CONFIG = {
    "normalizer": {"type": None},
    "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": None, "use_regex": True},
    "model": {
        "type": "BPE",
        "dropout": None,
        "continuing_subword_prefix": None,
        "end_of_word_suffix": None,
        "ignore_merges": None,
    },
    "decoder": {"type": "ByteLevel"},
}
# Up to this many words, a scalar loop is faster than the vectorized one.
_SMALL_BATCH_WORDS = 8


@dataclass(frozen=True)
class TokenAutomaton:
    """Transitions, arc labels, and the added tokens that are extracted before pre-tokenization."""

    transitions: Transitions
    reader: LabelMatcher
    # The bytes and byte length of each token, indexed by id.
    labels: pa.Array
    sizes: np.ndarray
    added: Mapping[bytes, int]

    @classmethod
    def compile(
        cls,
        vocab: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: Mapping[bytes, int],
    ) -> TokenAutomaton:
        """Compile a vocabulary and its merges into an automaton.

        Every byte must be a token, and every merge must create a new token from two earlier ones.
        """
        known_tokens = {bytes([byte]) for byte in range(256)}
        for left, right in merges:
            if (
                left not in known_tokens
                or right not in known_tokens
                or left + right in known_tokens
            ):
                raise ValueError(
                    f"The merge of {left!r} and {right!r} is out of order or repeated"
                )
            known_tokens.add(left + right)
        if not known_tokens <= vocab.keys():
            raise ValueError(
                f"The token {min(known_tokens - vocab.keys())!r} has no id"
            )
        id_to_bytes = {
            token: text for text, token in [*vocab.items(), *added_tokens.items()]
        }
        if max(id_to_bytes) >= MAX_TOKENS:
            raise ValueError(f"There are more than {MAX_TOKENS} ids")
        labels = [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 1)]
        alphabet = [vocab[bytes([byte])] for byte in range(256)]
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        transitions = compile_merges(len(labels), alphabet, merge_ids)
        arc_tokens = np.flatnonzero(transitions.targets != NO_TOKEN).tolist()
        matcher = LabelMatcher.of({labels[token]: token for token in arc_tokens})
        return cls(
            transitions,
            matcher,
            pa.array(labels),
            np.array(list(map(len, labels))),
            added_tokens,
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenAutomaton:
        """Load and compile a `tokenizers` JSON file, ignoring truncation and padding settings."""
        file_df = spark.read.format("binaryFile").load(path)
        if file_df.select("length").first()[0] > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to be a tokenizer")
        config = json.loads(file_df.select("content").first()[0])
        for section, expected in _REQUIRED_CONFIG.items():
            actual = {"use_regex": True, **(config.get(section) or {})}
            if any(
                (actual.get(name) or None) != value for name, value in expected.items()
            ):
                raise ValueError(
                    f"The {section} of {path} is not that of plain byte-level BPE"
                )
        added_tokens = config.get("added_tokens", [])
        model = config["model"]
        if any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                f"{path} has added tokens that depend on their surroundings"
            )
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
        )

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls.compile(
            {to_bytes(text): token for text, token in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            {token["content"].encode(): token["id"] for token in added_tokens},
        )

    def paths(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-empty words, returning the token ids and each word's offset into them.

        Every prefix of a word also has a unique path. Its last arc is the only token that ends
        there and has a transition from the state before it. Words advance in lockstep, byte by byte.
        """
        # One slot per prefix, including empty ones, holding its last arc and the resulting state.
        slot_offsets = offsets + np.arange(len(offsets))
        padded = np.insert(data, offsets[:-1], 0)
        arcs = np.full(len(padded), NO_TOKEN)
        states = np.full(len(padded), START)
        slots = slot_offsets[:-1] + 1
        ends = slot_offsets[1:]
        nodes = np.zeros(len(offsets) - 1, np.int32)
        while len(slots) > _SMALL_BATCH_WORDS:
            nodes = self.reader.after(nodes, padded[slots])
            pending_slots = slots
            tokens = self.reader.longest[nodes]
            while len(pending_slots):
                arcs[pending_slots], states[pending_slots] = (
                    tokens,
                    self.transitions.targets[tokens],
                )
                prev_states = states[pending_slots - self.sizes[tokens]]
                rejected = np.flatnonzero(
                    self.transitions.has_arc(prev_states, tokens) == 0
                )
                pending_slots = pending_slots[rejected]
                tokens = self.reader.shorter[tokens[rejected]]
            has_next = slots + 1 < ends
            slots = slots[has_next] + 1
            ends = ends[has_next]
            nodes = nodes[has_next]
        for start, end, node in zip(slots, ends, nodes):
            for slot, byte in enumerate(padded[start:end].tobytes(), start):
                node = self.reader.after(node, byte)
                token = self.reader.longest[node]
                while not self.transitions.has_arc(
                    states[slot - self.sizes[token]], token
                ):
                    token = self.reader.shorter[token]
                arcs[slot], states[slot] = token, self.transitions.targets[token]

        is_on_path = np.zeros(len(arcs), bool)
        slots = slot_offsets[1:] - 1
        while len(slots):
            is_on_path[slots] = True
            slots = slots - self.sizes[arcs[slots]]
            slots = slots[arcs[slots] != NO_TOKEN]
        path_slots = np.flatnonzero(is_on_path)
        return arcs[path_slots].astype(np.int32), path_slots.searchsorted(slot_offsets)
