"""Fuzzy matching of words against a lexicon.

Each word gets a Levenshtein automaton that accepts strings within edit distance 2. The automaton
traverses the lexicon trie, pruning branches that cannot match (Schulz and Mihov, 2002). Its state
is one bitmask per edit count (Wu and Manber, 1992): bit j is set if the characters read so far are
within that many edits of the word's first j characters. Traversal is vectorized over batches of
words. The rare terms too long for the bitmasks are compared directly, with the same result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from os.path import commonprefix

import numpy as np

from stayledger.llm.characters import to_code_points
from stayledger.llm.tasks import lengths_to_offsets, concat_ranges

MAX_EDITS = 2
# Bitmasks are 32 bits wide, and a word may be up to MAX_EDITS longer than the term it matches.
MAX_TRIE_TERM_LENGTH = 31 - MAX_EDITS
WORDS_PER_TRAVERSAL = 512


class LexiconTrie:
    """A trie of lexicon terms, each with its own maximum edit distance.

    Nodes are numbered in breadth-first order, so the children of a node are contiguous.
    """

    def __init__(self, tolerances: Mapping[str, int]) -> None:
        short_terms = {}
        self.long_terms = defaultdict(list)
        for term_id, (term, max_edits) in enumerate(tolerances.items()):
            if not (term and 0 <= max_edits <= MAX_EDITS):
                raise ValueError(f"Cannot match {term!r} within {max_edits} edits")
            if len(term) <= MAX_TRIE_TERM_LENGTH:
                short_terms[term] = term_id, max_edits
            else:
                for word_length in range(
                    len(term) - max_edits, len(term) + max_edits + 1
                ):
                    self.long_terms[word_length].append((term, term_id, max_edits))
        prefixes = {
            term[:end] for term in short_terms for end in range(len(term) + 1)
        } | {""}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self.n_children = np.bincount(parents, minlength=len(prefixes))
        self.first_child = 1 + lengths_to_offsets(self.n_children)[:-1]
        last_letters = to_code_points(
            "".join(prefix[-1:] or "\0" for prefix in prefixes)
        )
        self.letters, self.letter = np.unique(last_letters, return_inverse=True)

        # Per node: the term ending there, and its subtree's edit limit and matchable word lengths.
        self.term = np.full(len(prefixes), -1)
        self.tolerance = np.array(list(tolerances.values()), np.int64)
        self.most_edits = np.zeros(len(prefixes), np.int8)
        self.word_lengths = np.zeros(len(prefixes), np.uint32)
        for term, (term_id, max_edits) in short_terms.items():
            path = [node_by_prefix[term[:end]] for end in range(len(term) + 1)]
            self.term[path[-1]] = term_id
            self.most_edits[path] = np.maximum(self.most_edits[path], max_edits)
            self.word_lengths[path] |= (2 << len(term) + max_edits) - (
                1 << max(len(term) - max_edits, 1)
            )

    def search(self, words: list[str]) -> Iterator[tuple[str, int, int]]:
        """Yield (word, term id, edit distance) for every match."""
        for word in words if self.long_terms else ():
            for term, term_id, max_edits in self.long_terms.get(len(word), ()):
                if (
                    distance := _bounded_edit_distance(word, term, max_edits)
                ) <= max_edits:
                    yield word, term_id, distance
        length_mask = int(self.word_lengths[0])
        words = [word for word in words if length_mask >> len(word) & 1]
        for start in range(0, len(words), WORDS_PER_TRAVERSAL):
            yield from self._walk(words[start : start + WORDS_PER_TRAVERSAL])

    def _walk(self, words: list[str]) -> Iterator[tuple[str, int, int]]:
        lengths = np.array([len(word) for word in words])
        match_masks = self._letter_masks(words, lengths)
        accept_bits = (1 << lengths).astype(np.uint32)
        word_ids, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << n) - 1, np.uint32) for n in range(MAX_EDITS + 1)
        ]
        while len(word_ids):
            parents = np.repeat(np.arange(len(word_ids)), self.n_children[nodes])
            word_ids, nodes = word_ids[parents], concat_ranges(
                self.first_child[nodes], self.n_children[nodes]
            )
            eligible = np.flatnonzero(self.word_lengths[nodes] & accept_bits[word_ids])
            word_ids, nodes, parents = (
                word_ids[eligible],
                nodes[eligible],
                parents[eligible],
            )
            states = _step(
                [mask[parents] for mask in states],
                match_masks[word_ids, self.letter[nodes]],
            )
            active = np.flatnonzero(
                np.choose(self.most_edits[nodes], states)
                & 2 * accept_bits[word_ids] - 1
            )
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [mask[active] for mask in states],
            )

            terminals = np.flatnonzero(self.term[nodes] >= 0)
            term_ids = self.term[nodes[terminals]]
            distances = sum(
                (mask[terminals] & accept_bits[word_ids[terminals]]) == 0
                for mask in states
            )
            for match in np.flatnonzero(distances <= self.tolerance[term_ids]):
                yield words[word_ids[terminals[match]]], int(term_ids[match]), int(
                    distances[match]
                )

    def _letter_masks(self, words: list[str], lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask of the 1-based positions of each lexicon letter in each word."""
        code_points = to_code_points("".join(words))
        letter_ids = np.minimum(
            self.letters.searchsorted(code_points), len(self.letters) - 1
        )
        bits = np.where(
            self.letters[letter_ids] == code_points, 2 << concat_ranges(0, lengths), 0
        )
        masks = np.zeros((len(words), len(self.letters)), np.uint32)
        flat_indices = (
            np.repeat(np.arange(len(words)), lengths) * len(self.letters) + letter_ids
        )
        np.add.at(masks.ravel(), flat_indices, bits.astype(np.uint32))
        return masks


def _step(states: list[np.ndarray], match_masks: np.ndarray) -> list[np.ndarray]:
    """Advance the automata by one character via a match, insertion, substitution or deletion."""
    next_states = [states[0] << 1 & match_masks]
    for fewer_edits, same_edits in zip(states, states[1:]):
        next_states.append(
            same_edits << 1 & match_masks
            | fewer_edits
            | (fewer_edits | next_states[-1]) << 1
        )
    return next_states


def _bounded_edit_distance(a: str, b: str, limit: int) -> int:
    """Return the edit distance if it is at most `limit`, otherwise some value above `limit`."""
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    if not (a and b and limit):
        return max(len(a), len(b))
    return 1 + min(
        _bounded_edit_distance(*suffixes, limit - 1)
        for suffixes in ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    )
