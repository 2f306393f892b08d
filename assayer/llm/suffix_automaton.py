"""A generalised suffix automaton over the words of benchmark items."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches any contiguous word sequence of any item, and maps windows to the items that contain them.

    A window is ``window`` consecutive words of an item, or the whole item if shorter. Words are integer ids below
    2 ** 32. Each state represents the substrings with the same end positions; its suffix link points to the state of
    their next shorter suffixes.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int) -> None:
        self._lengths = array("i", [0])
        self._links = array("i", [-1])
        transitions: list[dict[int, int]] = [{}]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(transitions, state, word)
        self._keys = array(
            "q",
            (
                state << 32 | word
                for state, edges in enumerate(transitions)
                for word in sorted(edges)
            ),
        )
        self._targets = array(
            "i", (edges[word] for edges in transitions for word in sorted(edges))
        )
        self._mark_windows(items, window)

    def _extend(self, transitions: list[dict[int, int]], last: int, word: int) -> int:
        if word in transitions[last]:
            return self._exact_target(transitions, last, word)
        new_state = self._add_state(transitions, {}, self._lengths[last] + 1, 0)
        while last >= 0 and word not in transitions[last]:
            transitions[last][word], last = new_state, self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_target(transitions, last, word)
        return new_state

    def _exact_target(
        self, transitions: list[dict[int, int]], state: int, word: int
    ) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = transitions[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        self._links[target] = clone = self._add_state(
            transitions, dict(transitions[target]), length, self._links[target]
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word], state = clone, self._links[state]
        return clone

    def _add_state(
        self,
        transitions: list[dict[int, int]],
        edges: dict[int, int],
        length: int,
        link: int,
    ) -> int:
        transitions.append(edges)
        self._lengths.append(length)
        self._links.append(link)
        return len(transitions) - 1

    def _mark_windows(self, items: Sequence[Sequence[int]], window: int) -> None:
        """Mark each window's state with its items, and record every state's nearest marked state along suffix links."""
        by_length = sorted(range(1, len(self._lengths)), key=self._lengths.__getitem__)
        window_states = array("i", range(len(self._lengths)))
        for state in by_length:
            if self._lengths[self._links[state]] >= window:
                window_states[state] = window_states[self._links[state]]
        outputs = defaultdict(set)
        for item_index, item in enumerate(items):
            for state, length in self.walk(item):
                if length >= window or length == len(item):
                    outputs[window_states[state]].add((min(length, window), item_index))
        self._sizes = {
            state: tuple({size for size, _ in entries})
            for state, entries in outputs.items()
        }
        self._owners = {state: tuple(entries) for state, entries in outputs.items()}
        self._marked = array("i", bytes(4 * len(self._lengths)))
        for state in by_length:
            self._marked[state] = (
                state if state in outputs else self._marked[self._links[state]]
            )

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        state = length = 0
        for word in words:
            while not (target := self._target(state, word)) and state:
                state = self._links[state]
                length = self._lengths[state]
            state = target
            length = length + 1 if target else 0
            yield state, length

    def _target(self, state: int, word: int) -> int:
        key = state << 32 | word
        index = bisect_left(self._keys, key)
        return (
            self._targets[index]
            if index < len(self._keys) and self._keys[index] == key
            else 0
        )

    def windows(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the state and size of each window that is a suffix of the given match."""
        while state := self._marked[state]:
            yield from ((state, size) for size in self._sizes[state] if size <= length)
            state = self._links[state]

    def items(self, windows: Iterable[tuple[int, int]]) -> set[int]:
        """Return the indices of the items that contain any of the given windows."""
        return {
            index
            for state, size in windows
            for window_size, index in self._owners[state]
            if window_size == size
        }
