"""A generalised suffix automaton over sequences of word IDs."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT_STATE = 0


class SuffixAutomaton:
    """Recognises every substring of the indexed items, using at most two states per word.

    Each item is a (name, sequence, window length) tuple. A window is a substring of an item with
    that item's window length. At each position, the automaton reports the longest match and the
    windows that end there.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[int], int]]) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._windows: dict[int, dict[int, set]] = {}
        items = list(items)
        for _, sequence, _ in items:
            state = _ROOT_STATE
            for word in sequence:
                state = self._extend(state, word)
        for item in items:
            self._mark_windows(*item)
        self._nearest_marked = self._find_nearest_marked()
        self.shortest_window = min(
            (min(lengths) for lengths in self._windows.values()), default=1
        )
        self.one_word_windows = [
            word
            for word, state in self._moves[_ROOT_STATE].items()
            if 1 in self._windows.get(state, ())
        ]

    def walk(self, sequence: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each word, yield the state and length of the longest suffix found in any item."""
        transitions = self._moves
        state = _ROOT_STATE
        match_length = 0
        for word in sequence:
            while state != _ROOT_STATE and word not in transitions[state]:
                state = self._link[state]
                match_length = self._length[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            yield state, match_length

    def windows_ending(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, set]]:
        """Yield the length and item names of each window ending at the given step of `walk`."""
        state = self._nearest_marked[state]
        while state != _ROOT_STATE:
            yield from (
                window
                for window in self._windows[state].items()
                if window[0] <= match_length
            )
            state = self._nearest_marked[self._link[state]]

    def _add_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._moves) - 1

    def _extend(self, last: int, word: int) -> int:
        """Extend a prefix by `word` and return its state, which may exist from an earlier item."""
        if word in self._moves[last]:
            return self._exact_target(last, word)
        state = self._add_state(self._length[last] + 1, _ROOT_STATE, {})
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._link[last]
        if last >= 0:
            self._link[state] = self._exact_target(last, word)
        return state

    def _exact_target(self, source: int, word: int) -> int:
        """Return the state whose longest string is that of `source` plus `word`; clone if needed."""
        target = self._moves[source][word]
        length = self._length[source] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._moves[target]))
        self._link[target] = clone
        while source >= 0 and self._moves[source].get(word) == target:
            self._moves[source][word] = clone
            source = self._link[source]
        return clone

    def _mark_windows(
        self, name: Hashable, sequence: Sequence[int], window_length: int
    ) -> None:
        state = _ROOT_STATE
        for prefix_length, word in enumerate(sequence, 1):
            state = self._moves[state][word]
            while self._length[self._link[state]] >= window_length:
                state = self._link[state]
            if prefix_length >= window_length:
                self._windows.setdefault(state, {}).setdefault(
                    window_length, set()
                ).add(name)

    def _find_nearest_marked(self) -> list[int]:
        """Map each state to its nearest suffix-link ancestor with a window, including itself."""
        nearest = [_ROOT_STATE] * len(self._moves)
        for state in sorted(range(1, len(nearest)), key=self._length.__getitem__):
            nearest[state] = (
                state if state in self._windows else nearest[self._link[state]]
            )
        return nearest
