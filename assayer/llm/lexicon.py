"""Fuzzy term matching by intersecting a trie with vectorized Levenshtein automata."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from assayer.llm.texts import concat_ranges

MAX_TERM_LENGTH = 28
MAX_EDIT_DISTANCE = 2

_PAIR_BATCH_SIZE = 1 << 20


def edits_allowed(term: str) -> int:
    """Return the term's maximum edit distance: 0 for up to 3 characters, 1 for 4 to 7, and 2 for 8 or more."""
    return min(len(term) // 4, MAX_EDIT_DISTANCE)


class Lexicon:
    """Array-backed trie. Nodes are sorted by prefix length, then lexicographically, so siblings are contiguous."""

    def __init__(self, terms: Sequence[str]) -> None:
        if not all(0 < len(term) <= MAX_TERM_LENGTH for term in terms):
            raise ValueError(f"A term has 1 to {MAX_TERM_LENGTH} letters")
        self.terms = list(terms)
        prefixes = sorted(
            {"", *(term[:end] for term in terms for end in range(len(term) + 1))}
        )
        prefixes.sort(key=len)
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        letters = [ord(prefix[-1]) if prefix else 0 for prefix in prefixes]
        self._alphabet, self._letter = np.unique(letters, return_inverse=True)
        self._children = np.bincount(
            [node_ids[prefix[:-1]] for prefix in prefixes[1:]], minlength=len(prefixes)
        )
        self._first_child = np.cumsum(self._children) - self._children + 1
        self._term = np.full(len(prefixes), -1)
        self._allowed = np.array([edits_allowed(term) for term in terms], np.int64)
        # For each edit count and node, a bitmask of the word lengths that a term in its subtree can still match.
        self._viable = np.zeros((MAX_EDIT_DISTANCE + 1, len(prefixes)), np.uint32)
        for term_idx, (term, edits) in enumerate(
            zip(terms, self._allowed.tolist(), strict=True)
        ):
            self._term[node_ids[term]] = term_idx
            path = [node_ids[term[:end]] for end in range(len(term) + 1)]
            self._viable[: edits + 1, path] |= (2 << len(term) + edits) - (
                1 << len(term) - edits
            )

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return a 3 x N array of word index, term index and edit distance for matches within each term's edit limit."""
        batch_size = max(
            _PAIR_BATCH_SIZE // max(len(self.terms), len(self._alphabet), 256), 1
        )
        results = [np.empty((3, 0), np.int64)]
        for start in range(0, len(words), batch_size):
            results += [
                hits + [[start], [0], [0]]
                for hits in self._intersect(words[start : start + batch_size])
            ]
        return np.hstack(results)

    def closest(self, words: Sequence[str]) -> np.ndarray:
        """Like ``matches``, but return only the closest term per word, breaking ties by lowest term index."""
        hits = self.matches(words)
        hits = hits[:, np.lexsort(hits[[1, 2, 0]])]
        return hits[:, np.diff(hits[0], prepend=-1) > 0]

    def _intersect(self, words: Sequence[str]) -> list[np.ndarray]:
        """Traverse the trie breadth-first with each word's automaton, pruning (word, node) pairs that cannot match.

        Bit i of ``states[e]`` is set if the current prefix is within e edits of the word's first i letters.
        """
        letters = (
            np.array(words, f"U{MAX_TERM_LENGTH + MAX_EDIT_DISTANCE + 1}")
            .view(np.uint32)
            .reshape(len(words), -1)
        )
        word_idx, position = np.nonzero(letters)
        accept_masks = (1 << np.bincount(word_idx, minlength=len(words))).astype(
            np.uint32
        )
        letter_idx = np.searchsorted(self._alphabet[:-1], letters[word_idx, position])
        bits = np.where(
            self._alphabet[letter_idx] == letters[word_idx, position], 2 << position, 0
        )
        alphabet_size = len(self._alphabet)
        letter_masks = np.bincount(
            word_idx * alphabet_size + letter_idx, bits, len(words) * alphabet_size
        ).astype(np.uint32)

        word_idx, nodes, results = (
            np.arange(len(words)),
            np.zeros(len(words), np.int64),
            [],
        )
        states = [
            np.full(len(words), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDIT_DISTANCE + 1)
        ]
        while len(word_idx):
            fanout = self._children[nodes]
            word_idx, nodes = word_idx.repeat(fanout), concat_ranges(
                self._first_child[nodes], fanout
            )
            match_mask = letter_masks[word_idx * alphabet_size + self._letter[nodes]]
            accept_bit = accept_masks[word_idx]
            prev_states = [state.repeat(fanout) for state in states]
            states, active = [prev_states[0] << 1 & match_mask], np.zeros(
                len(word_idx), bool
            )
            for lower_state, state in zip(prev_states, prev_states[1:], strict=False):
                states.append(
                    (
                        state << 1 & match_mask
                        | lower_state
                        | (lower_state | states[-1]) << 1
                    )
                    & (accept_bit | accept_bit - 1)
                )
            for state, length_masks in zip(states, self._viable, strict=True):
                active |= (state != 0) & (length_masks[nodes] & accept_bit != 0)
            active = np.flatnonzero(active)
            word_idx, nodes, states = (
                word_idx[active],
                nodes[active],
                [state[active] for state in states],
            )
            terminal_idx = np.flatnonzero(self._term[nodes] >= 0)
            distance = sum(
                state[terminal_idx] & accept_masks[word_idx[terminal_idx]] == 0
                for state in states
            )
            hits = np.stack(
                [word_idx[terminal_idx], self._term[nodes[terminal_idx]], distance]
            )
            results.append(hits[:, distance <= self._allowed[hits[1]]])
        return results
