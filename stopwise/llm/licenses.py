"""Detect license notices using conditional compression.

A block of text that quotes a template compresses much better when Zstandard is given that template
as a raw dictionary. Templates are ranked by bytes saved and the first one that matches the block is
selected, so a full license is preferred to its opening sentence, and three clauses to two.
Compression cannot detect that a word like "Lesser" or "not" changes the meaning, so the best match
is aligned with the block word by word and confirmed only if the differences are few and
insignificant. The corpus is scanned in a single pass with no shuffle.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopwise.llm.blocks import select_texts
from stopwise.llm.license_templates import bare_names, standard_templates

# Synonyms that are normalized to "licensed".
_GRANT_WORDS = (
    "licenced",
    "released",
    "distributed",
    "published",
    "available",
    "provided",
)
# Maximum fraction of a template's words that may differ in a confirmed notice and in a reported
# notice, respectively. A short template must therefore match exactly to be confirmed.
CONFIRMED_DIFFERENCE = 0.1
REPORTED_DIFFERENCE = 0.5
# A match with at least this many more words than the template is treated as having an added clause.
ADDED_CLAUSE_WORDS = 5
# Compression savings within this many bytes of each other are rounding noise and count as a tie.
TIE_TOLERANCE_BYTES = 3

# Stop words removed before comparison.
_FILLER_WORDS = {"the", "a", "an", "of", "terms", "version", "v", "gnu"}
# A difference in any of these words, or in a number, is always significant.
_NEGATIONS = {
    "not",
    "no",
    "non",
    "never",
    "neither",
    "nor",
    "none",
    "nothing",
    "except",
}
_QUALIFIERS = {
    "general",
    "lesser",
    "library",
    "affero",
    "noncommercial",
    "only",
    "without",
    "sell",
}
# Prefix length of a multi-sentence template. A sentence with most of these words starts a candidate.
_OPENING_WORDS = 12
# Words too common to indicate a license. Numbers are treated the same way.
_COMMON_WORDS = set(
    "all and any are as at by can for in is it or that this to use with you your".split()
)

_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+?(?=v\d)|[^\W\d_]+")
_SENTENCE_END = re.compile(r"[.!?](?<!\bv\.)\s|\n\s*\n")
_CLAUSE_END = re.compile(r"""[\n,;:()\[\]<>|"“”–—]|\s[-/]\s""")
_LIST_NUMBER = re.compile(r"(?<=[.:;])(?<!\bv\.)[\s*#/]+\(?\d[.)](?=\s+[a-z])")
# An SPDX tag holds an expression of license and exception ids combined with operators.
_SPDX_ID = r"[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?"
_SPDX_OPERATOR = r"[ )]+(?:and|or|with)[ (]+"
_SPDX_TAG = re.compile(
    rf"spdx-license-identifier:[\s*#(]*({_SPDX_ID}(?:{_SPDX_OPERATOR}{_SPDX_ID})*)",
    re.IGNORECASE,
)
_SPDX_TAG_WORDS = ("spdx", "license", "identifier")
_NOTICE_SCHEMA = "license: string, confirmed: boolean, size_reduction: double, differences: array<string>"


class Notice(NamedTuple):
    license: str
    confirmed: bool
    # Fraction of the block's compressed size saved by using the template as a dictionary.
    size_reduction: float
    # Word-level diff against the template: -word for a deletion, +word for an insertion.
    differences: list[str]


class _Template(NamedTuple):
    license: str
    words: tuple[str, ...]
    is_bare_name: bool

    @classmethod
    def of(cls, name: str, template_text: str, is_bare_name: bool) -> _Template:
        tag = _SPDX_TAG.fullmatch(template_text)
        return cls(
            name,
            _spdx_tag_words(tag[1]) if tag else tuple(_tokenize(template_text)),
            is_bare_name,
        )

    @property
    def is_tag(self) -> bool:
        return self.words[:-1] == _SPDX_TAG_WORDS

    @property
    def max_edits(self) -> int:
        return math.ceil(REPORTED_DIFFERENCE * len(self.words)) - 1

    @property
    def cues(self) -> Sequence[str]:
        """The most distinctive words, enough that every reported notice contains at least one."""
        if self.is_bare_name and self.max_edits:
            return self.words[:1]
        ranked = sorted(
            self.words, key=lambda word: (not _is_distinctive(word), -len(word))
        )
        return ranked[: self.max_edits + 1]

    def is_hinted_at(self, words: Sequence[str]) -> bool:
        """Check that an inexact match shares enough distinctive words to rule out coincidence."""
        if self.is_bare_name:
            return self.words[0] in words
        distinctive = set(filter(_is_distinctive, self.words))
        return len(distinctive.intersection(words)) >= min(2, len(distinctive))


class _TextBlock:
    """A tokenized block of text, with the word offsets at which its sentences and clauses start."""

    def __init__(self, text: str) -> None:
        self.words = []
        self.sentences = []
        self.clauses = [0]
        for sentence in _SENTENCE_END.split(_LIST_NUMBER.sub("", text)):
            self.sentences.append(len(self.words))
            for clause in _CLAUSE_END.split(sentence):
                self.words += _tokenize(clause)
                self.clauses.append(len(self.words))

    def negations(self, span: range) -> set[str]:
        """Return negations before `span` in its sentence (since any "but") or after it in its clause."""
        start = self.sentences[bisect_right(self.sentences, span.start) - 1]
        before = (
            " ".join(["", *self.words[start : span.start], ""])
            .split(" but ")[-1]
            .split()
        )
        after = self.words[
            span.stop : self.clauses[bisect_left(self.clauses, span.stop)]
        ]
        return _NEGATIONS.intersection(before) | {"not", "never"}.intersection(after)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    cue: str | None = None,
) -> DataFrame:
    """Return each document's `doc_id` and `notices`, one per license, confirmed and closest first.

    `templates` are (license, text) pairs. Standard licenses among them are also matched by name
    alone. A candidate block starts at a sentence matching the regex `cue`, which is derived from
    the templates by default. Modified or negated notices, passing mentions of a license name, and
    unknown SPDX ids are reported as unconfirmed for manual review. Ties in compression savings are
    broken by confirmed status, then by closest and longest match, then by license name. Null or
    empty text has no notices. Duplicate rows are scanned independently.
    """
    templates = standard_templates() if templates is None else list(templates)
    schema = StructType.fromDDL(f"doc_id long, notices array<struct<{_NOTICE_SCHEMA}>>")
    arrow_schema = to_arrow_schema(schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, cue)
        for batch in batches:
            has_cue = pc.match_substring_regex(
                batch["text"], scanner.cue, ignore_case=True
            )
            notices = [[]] * len(batch)
            for row in np.flatnonzero(has_cue):
                notices[row] = scanner.notices(
                    batch["text"][row].as_buffer().to_pybytes()
                )
            yield pa.record_batch([batch["doc_id"], notices], schema=arrow_schema)

    return select_texts(docs).mapInArrow(scan_batches, schema)


class LicenseScanner:
    """Match text against license templates, using one dictionary compressor per template."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], cue: str | None = None
    ) -> None:
        licenses = {name for name, _ in templates}
        specs = [(name, template_text, False) for name, template_text in templates]
        specs += [
            (name, template_text, True)
            for name, template_text in bare_names()
            if name in licenses
        ]
        self._templates = list(dict.fromkeys(_Template.of(*spec) for spec in specs))
        # Map each multi-sentence template's prefix to the number of characters to read after it.
        self._extents, first_sentences = {}, []
        for name, template_text, is_bare_name in sorted(
            specs, key=lambda spec: len(spec[1])
        ):
            first, *rest = _SENTENCE_END.split(template_text, maxsplit=1)
            first_sentences.append(_Template.of(name, first, is_bare_name))
            if rest:
                self._extents[frozenset(first_sentences[-1].words[:_OPENING_WORDS])] = (
                    2 * len(template_text)
                )
        self.cue = _build_cue_pattern(first_sentences) if cue is None else cue
        self._cue = re.compile(self.cue)
        self._holders = {}
        for template_idx, template in enumerate(self._templates):
            for word in template.words:
                self._holders.setdefault(word, []).append(template_idx)
        self._plain = _build_compressor([])
        self._primed = [
            _build_compressor(template.words) for template in self._templates
        ]
        self._reach = 20 * max(
            (len(sentence.words) for sentence in first_sentences), default=0
        )
        # Cache results because the same few notices recur throughout a corpus.
        self._judged = lru_cache(1 << 12)(self._judge)

    def notices(self, text: bytes) -> list[Notice]:
        parts = _SPDX_TAG.split(text.decode(errors="replace"))
        blocks = (
            block for prose in parts[::2] for block in self._blocks(prose.lower())
        )
        matches = [notice for block in blocks for notice in self._judged(block)]
        spdx_ids = (
            spdx_id
            for tag in parts[1::2]
            for spdx_id in re.split(f"(?i){_SPDX_OPERATOR}", tag)
        )
        matches += map(self._judge_id, spdx_ids)
        best_by_license = {}
        for notice in sorted(
            matches, key=lambda n: (not n.confirmed, -n.size_reduction, n.license)
        ):
            best_by_license.setdefault(notice.license, notice)
        return list(best_by_license.values())

    def ranked(self, words: Sequence[str]) -> list[tuple[_Template, int, float]]:
        """Rank templates with enough word overlap to match, as (template, bytes saved, fraction saved)."""
        overlap_counts = Counter(
            idx for word in set(words) for idx in self._holders.get(word, ())
        )
        data, sizes = _serialize_words(words), []
        for idx, n_shared in overlap_counts.items():
            template = self._templates[idx]
            if len(template.words) - n_shared <= template.max_edits:
                sizes.append((len(self._primed[idx].compress(data)), template))
        baseline_size = len(self._plain.compress(data)) if sizes else 1
        return [
            (template, baseline_size - size, 1 - size / baseline_size)
            for size, template in sorted(sizes)
        ]

    def _blocks(self, text: str) -> Iterator[str]:
        """Yield the sentence around each cue, extended if it starts a multi-sentence template."""
        open_span, open_until, last_span = None, 0, None
        for cue_match in self._cue.finditer(text):
            before = text[max(0, cue_match.start() - self._reach) : cue_match.start()]
            after = text[cue_match.start() : cue_match.start() + self._reach]
            start = cue_match.start() - len(_SENTENCE_END.split(before)[-1])
            end = cue_match.start() + len(_SENTENCE_END.split(after, maxsplit=1)[0])
            if (start, end) == last_span:
                continue
            last_span, words = (start, end), set(_tokenize(text[start:end]))
            matched_prefixes = (
                prefix
                for prefix in self._extents
                if 4 * len(prefix - words) < len(prefix)
            )
            extents = [self._extents[prefix] for prefix in matched_prefixes]
            if open_span is not None and (
                start >= open_until or extents and start >= open_span[1]
            ):
                yield text[open_span[0] : min(start, open_until)]
                open_span = None
            if open_span is None and not extents:
                yield text[start:end]
            elif open_span is None:
                open_span = last_span
                open_until = end + max(extents)
            elif end > open_until:
                yield text[start:end]
        if open_span is not None:
            yield text[open_span[0] : open_until]

    def _judge(self, text: str) -> list[Notice]:
        """Return a block's confirmed notices and name mentions, or else its closest partial match."""
        block, notices = _TextBlock(text), []
        pending_ranges = [range(len(block.words))]
        while pending_ranges:
            search_range = pending_ranges.pop()
            notice, span = self._winner(block, search_range)
            if notice and (notice.confirmed or not notice.differences or not notices):
                notices.append(notice)
                pending_ranges += [
                    range(search_range.start, span.start),
                    range(span.stop, search_range.stop),
                ]
        return notices

    def _winner(
        self, block: _TextBlock, search_range: range
    ) -> tuple[Notice | None, range | None]:
        """Return the notice and span of the top-ranked matching template, after breaking ties."""
        candidates, min_bytes_saved = [], -math.inf
        for template, bytes_saved, reduction in self.ranked(
            block.words[search_range.start : search_range.stop]
        ):
            if bytes_saved < min_bytes_saved:
                break
            if not template.is_tag and (
                match := _match_template(template, block, search_range)
            ):
                span, n_edits, confirmed, differences = match
                sort_key = (
                    not confirmed,
                    2 * n_edits - len(template.words),
                    template.license,
                )
                notice = Notice(template.license, confirmed, reduction, differences)
                candidates.append((sort_key, notice, span))
                min_bytes_saved = max(
                    min_bytes_saved, bytes_saved - TIE_TOLERANCE_BYTES
                )
        return min(
            candidates, key=lambda candidate: candidate[0], default=(None, None, None)
        )[1:]

    def _judge_id(self, spdx_id: str) -> Notice:
        """Match a whole SPDX id. An id with no template is reported verbatim as unconfirmed."""
        words = _spdx_tag_words(spdx_id)
        for template, _, reduction in self.ranked(words):
            if template.words == words:
                return Notice(template.license, True, reduction, [])
        return Notice(spdx_id, False, 0.0, [f"+{words[-1]}"])


def _match_template(
    template: _Template, block: _TextBlock, search_range: range
) -> tuple[range, int, bool, list[str]] | None:
    """Return (span, edit distance, confirmed, differences) for a match in `search_range`, or None."""
    span, n_edits, differences = align(
        template.words, block.words[search_range.start : search_range.stop]
    )
    span = search_range[span.start : span.stop]
    matched_words = block.words[span.start : span.stop]
    if n_edits > template.max_edits or not template.is_hinted_at(matched_words):
        return None
    modifiers, is_close = block.negations(span), n_edits <= CONFIRMED_DIFFERENCE * len(
        template.words
    )
    is_close = (
        is_close and len(matched_words) - len(template.words) < ADDED_CLAUSE_WORDS
    )
    if template.is_bare_name:
        modifiers |= _QUALIFIERS.intersection(
            block.words[search_range.start : span.start][-1:]
        )
        is_close = is_close and {span.start, span.stop}.issubset(block.clauses)
    differences = [f"+{word}" for word in sorted(modifiers)] + differences
    preserves_meaning = not any(_is_decisive(change[1:]) for change in differences)
    return span, n_edits, is_close and preserves_meaning, differences


def align(
    template: Sequence[str], words: Sequence[str]
) -> tuple[range, int, list[str]]:
    """Return the span of `words` closest to `template`, its edit distance, and the word-level diff."""
    costs = [[0] * (len(words) + 1)]
    for template_word in template:
        prev_row, row = costs[-1], [len(costs)]
        for j, word in enumerate(words):
            row.append(
                min(
                    prev_row[j] + (word != template_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        costs.append(row)
    n_edits = min(costs[-1])
    end = j = len(words) - costs[-1][::-1].index(n_edits)
    i, differences = len(template), []
    while i:
        is_mismatch = not j or words[j - 1] != template[i - 1]
        is_diagonal = j > 0 and costs[i][j] == costs[i - 1][j - 1] + is_mismatch
        is_deletion = not is_diagonal and costs[i][j] == costs[i - 1][j] + 1
        if not is_deletion:
            j -= 1
            differences += [f"+{words[j]}"] * (is_mismatch or not is_diagonal)
        if is_diagonal or is_deletion:
            i -= 1
            differences += [f"-{template[i]}"] * (is_mismatch or is_deletion)
    return range(j, end), n_edits, differences[::-1]


def _build_cue_pattern(templates: Sequence[_Template]) -> str:
    """Build a regex matching the cue words and their variants, even next to a version ("GPLv3")."""
    variants = {"licensed": _GRANT_WORDS, "license": ("licence",), "not": (r"\w*n't",)}
    cues = {word for template in templates for word in template.cues}
    cues.update(
        variant for word in cues & variants.keys() for variant in variants[word]
    )
    # Arrow's word boundaries are ASCII-only, so non-ASCII words are matched without them.
    ascii_pattern = "|".join(sorted(filter(str.isascii, cues))) or r"\b\B"
    non_ascii_cues = sorted(word for word in cues if not word.isascii())
    return "|".join([rf"(?:\b|[\d_])(?:{ascii_pattern})(?:\b|_|v?\d)", *non_ascii_cues])


def _is_distinctive(word: str) -> bool:
    return word not in _COMMON_WORDS and not word[0].isdigit()


def _is_decisive(word: str) -> bool:
    return word in _NEGATIONS or word in _QUALIFIERS or word[0].isdigit()


def _tokenize(text: str) -> list[str]:
    tokens = _WORD.findall(re.sub(r"n['’ʼ]t\b|(?<=\bcan)not\b", " not", text.lower()))
    tokens = (
        "licensed" if word in _GRANT_WORDS else word.removesuffix(".0")
        for word in tokens
    )
    return [
        "license" if word == "licence" else word
        for word in tokens
        if word not in _FILLER_WORDS
    ]


def _spdx_tag_words(spdx_id: str) -> tuple[str, ...]:
    return *_SPDX_TAG_WORDS, re.sub(r"(-only|-or-later|\+)$", "", spdx_id.lower())


def _serialize_words(words: Sequence[str]) -> bytes:
    # Add padding because Zstandard does not match in the last few bytes or in a very short dictionary.
    return " ".join(words).encode() + b" 01234567"


def _build_compressor(template: Sequence[str]) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        _serialize_words(template), zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=19, dict_data=dictionary, write_content_size=False
    )
