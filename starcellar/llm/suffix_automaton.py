"""Generalised suffix automaton over word codes (Blumer et al., 1987) for finding matching word windows."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Accepts every contiguous word sequence in the given items, using at most two states per input word.

    A window is ``width`` consecutive words of an item, or the whole item if it is shorter. Each state represents at
    most one window, so the state uniquely identifies that window.
    """

    def __init__(self, items: Sequence[Sequence[int]], width: int):
        self.width = width
        self.moves: list[dict[int, int]] = [{}]
        self.suffix, self.longest = [-1], [0]
        for item in items:
            state = ROOT
            for word in item:
                state = self._extend(state, word)

        # Map each state to the nearest state on its suffix-link path that represents a sequence of at most ``width`` words.
        states_by_length = sorted(
            range(1, len(self.moves)), key=self.longest.__getitem__
        )
        truncated_states = list(range(len(self.moves)))
        for state in states_by_length:
            if self.longest[self.suffix[state]] >= width:
                truncated_states[state] = truncated_states[self.suffix[state]]
        self.items_of: dict[int, set[int]] = defaultdict(set)
        for item_index, item in enumerate(items):
            for state, match_length in self.walk(item):
                if match_length >= min(width, len(item)):
                    self.items_of[truncated_states[state]].add(item_index)
        self.nearest_window = [ROOT] * len(self.moves)
        for state in states_by_length:
            self.nearest_window[state] = (
                state
                if state in self.items_of
                else self.nearest_window[self.suffix[state]]
            )

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest sequence that ends there and occurs in an item."""
        transitions = self.moves
        state = ROOT
        match_length = 0
        for word in words:
            while state != ROOT and word not in transitions[state]:
                state = self.suffix[state]
                match_length = self.longest[state]
            state = transitions[state].get(word, ROOT)
            match_length = 0 if state == ROOT else match_length + 1
            yield state, match_length

    def windows_in(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, state) for every occurrence of an indexed window in ``words``."""
        for end, (state, match_length) in enumerate(self.walk(words), 1):
            window_state = self.nearest_window[state]
            while window_state != ROOT:
                window_size = min(self.longest[window_state], self.width)
                if window_size <= match_length:
                    yield end - window_size, end, window_state
                window_state = self.nearest_window[self.suffix[window_state]]

    def _extend(self, last_state: int, word: int) -> int:
        if word in self.moves[last_state]:
            return self._exact_successor(last_state, word)
        new_state = self._add_state({}, ROOT, self.longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.suffix[state]
        if state >= 0:
            self.suffix[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.suffix[target], self.longest[state] + 1
        )
        self.suffix[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.suffix[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.suffix.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
