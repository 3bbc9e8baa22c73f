"""Compile BPE merges into the automaton's lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

# Token ids of a merge: (left, right, merged).
Merge = tuple[int, int, int]

START, NO_TOKEN = 0, -1
# A state's outgoing arcs are a bitset, split into pages of this many bits that states can share.
_PAGE_BITS = 1024


@dataclass(frozen=True)
class Transitions:
    """Transition table: each state's outgoing arcs and their targets. All states are accepting.

    All arcs of a token lead to the same state. Lookups take scalars or arrays.
    """

    # Per token: its target state (-1 if it has no arcs), and its index in a state's bitset.
    targets: np.ndarray
    bit_numbers: np.ndarray
    # The page table of each state, and the bytes of each page.
    page_numbers: np.ndarray
    pages: np.ndarray

    def has_arc(self, state, token):
        bit = self.bit_numbers[token]
        page = self.page_numbers[state, bit // _PAGE_BITS]
        return self.pages[page, (bit & _PAGE_BITS - 1) >> 3] >> (bit & 7) & 1


def compile_merges(
    n_tokens: int, alphabet: Sequence[int], merges: Sequence[Merge]
) -> Transitions:
    """Build the transition table, starting from one state with a self-loop per alphabet token.

    Each merge adds an arc for the merged token alongside every path "left, right". The left arcs
    are then redirected to a copy of their target without the right arc, removing the unmerged path.

    A merged token therefore has the same source states as its left token at the time of the merge.
    To avoid setting its bit in all of them, each state starts with the bits of all future tokens
    set. A token's bit is cleared together with those of its descendants: the tokens that later
    merges build by appending to it.
    """
    bit_numbers, n_descendants = _number_tokens_preorder(n_tokens, merges)
    targets = [NO_TOKEN] * n_tokens
    pages = [(1 << _PAGE_BITS) - 1]
    for token in alphabet:
        targets[token] = START
    states = np.zeros((len(merges) + 1, -(-n_tokens // _PAGE_BITS)), np.int32)
    for new_state, (left, right, merged) in enumerate(merges, 1):
        mid_state, start_bit = targets[left], bit_numbers[right]
        end_bit, page = (
            start_bit + 1 + n_descendants[right],
            pages[states[mid_state, start_bit // _PAGE_BITS]],
        )
        n_descendants[left] -= 1 + n_descendants[merged]
        if (
            NO_TOKEN in (mid_state, targets[right])
            or not page >> start_bit % _PAGE_BITS & 1
        ):
            continue
        targets[merged], targets[left], states[new_state] = (
            targets[right],
            new_state,
            states[mid_state],
        )
        for page_index in range(start_bit // _PAGE_BITS, -(-end_bit // _PAGE_BITS)):
            low, high = (
                min(max(bit - page_index * _PAGE_BITS, 0), _PAGE_BITS)
                for bit in (start_bit, end_bit)
            )
            pages.append(
                pages[states[new_state, page_index]] & ~((1 << high) - (1 << low))
            )
            states[new_state, page_index] = len(pages) - 1

    reachable, targets = np.unique([NO_TOKEN, START, *targets], return_inverse=True)
    used_pages, page_numbers = np.unique(states[reachable[1:]], return_inverse=True)
    page_bytes = b"".join(
        pages[number].to_bytes(_PAGE_BITS // 8, "little") for number in used_pages
    )
    return Transitions(
        (targets[2:] - 1).astype(np.int32),
        np.array(bit_numbers, np.int32),
        page_numbers.reshape(len(reachable) - 1, -1).astype(
            np.min_scalar_type(len(used_pages))
        ),
        np.frombuffer(page_bytes, np.uint8).reshape(len(used_pages), -1),
    )


def _number_tokens_preorder(
    n_tokens: int, merges: Sequence[Merge]
) -> tuple[list[int], list[int]]:
    """Return each token's preorder number (latest merge first) and its descendant count."""
    n_descendants = [0] * n_tokens
    offset_from_parent = {}
    for left, _, merged in reversed(merges):
        offset_from_parent[merged] = 1 + n_descendants[left]
        n_descendants[left] += 1 + n_descendants[merged]
    numbers, next_number = [0] * n_tokens, 0
    for token in range(n_tokens):
        if token not in offset_from_parent:
            numbers[token], next_number = (
                next_number,
                next_number + 1 + n_descendants[token],
            )
    for left, _, merged in merges:
        numbers[merged] = numbers[left] + offset_from_parent[merged]
    return numbers, n_descendants


@dataclass(frozen=True)
class LabelMatcher:
    """Finds the arc labels that end at each input byte (Aho and Corasick, 1975)."""

    # A byte's high nibble selects one of a node's pages, and its low nibble the next node on it.
    page_numbers: np.ndarray
    pages: np.ndarray
    # Per node, the longest token ending there; per token, the longest token that is a proper suffix.
    longest: np.ndarray
    shorter: np.ndarray

    @classmethod
    def of(cls, tokens: Mapping[bytes, int]) -> LabelMatcher:
        prefixes = sorted(
            {text[:end] for text in tokens for end in range(len(text) + 1)}, key=len
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        node_info = [
            (len(p), prefix_to_node[p[:-1]], p[-1] if p else 0) for p in prefixes
        ]
        depths, parents, last_bytes = np.array(node_info).T
        node_tokens = np.array(
            [tokens.get(prefix, NO_TOKEN) for prefix in prefixes], np.int32
        )
        page_numbers, pages = np.zeros((2, len(prefixes), 16), np.int32)
        longest = node_tokens.copy()
        shorter = np.full(node_tokens.max() + 1, NO_TOKEN, np.int32)
        n_pages = 1
        for depth in range(1, depths[-1] + 1):
            nodes = np.arange(*depths.searchsorted([depth, depth + 1]))
            slots = parents[nodes] * 16 + (last_bytes[nodes] >> 4)
            low_nibbles = last_bytes[nodes] & 15
            # At this point the parents still have the transitions of their longest proper suffixes.
            suffix_links = pages[page_numbers.flat[slots], low_nibbles]
            changed_slots = np.unique(slots)
            new_pages = n_pages + np.arange(len(changed_slots))
            n_pages = n_pages + len(changed_slots)
            pages[new_pages], page_numbers.flat[changed_slots] = (
                pages[page_numbers.flat[changed_slots]],
                new_pages,
            )
            pages[page_numbers.flat[slots], low_nibbles] = nodes
            page_numbers[nodes], is_token = (
                page_numbers[suffix_links],
                node_tokens[nodes] != NO_TOKEN,
            )
            shorter[node_tokens[nodes[is_token]]] = longest[suffix_links[is_token]]
            longest[nodes[~is_token]] = longest[suffix_links[~is_token]]
        return cls(page_numbers, pages[:n_pages], longest, shorter)

    def after(self, node, byte):
        return self.pages[self.page_numbers[node, byte >> 4], byte & 15]
