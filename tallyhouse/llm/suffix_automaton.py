"""A generalised suffix automaton (Blumer et al., 1987) over the words of test items."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every word n-gram of any item, using at most two states per word.

    An item's **windows** are its n-grams of ``window`` words, or the whole item if it is shorter. ``windows[state]``
    maps a length to the items with a window of that length ending in the state. An entry applies only if the current
    match is at least that long.
    """

    def __init__(self, items: Sequence[tuple[str, Sequence[int]]], window: int):
        self._moves: list[dict[int, int]] = [{}]
        self._fallback, self._longest = [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.windows = self._find_windows(items, window)

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and the length of the longest match with any item ending at that word."""
        transitions = self._moves
        suffix_links = self._fallback
        max_lengths = self._longest
        state = match_length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            yield state, match_length

    def _new_state(
        self, max_length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._fallback.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._direct_successor(last, word)
        new_state = self._new_state(self._longest[last] + 1, {}, 0)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._fallback[last]
        if last >= 0:
            self._fallback[new_state] = self._direct_successor(last, word)
        return new_state

    def _direct_successor(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` followed by ``word``.

        The transition's target is cloned if it also represents longer n-grams.
        """
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, dict(self._moves[target]), self._fallback[target]
        )
        self._fallback[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._fallback[state]
        return clone

    def _find_windows(
        self, items: Sequence[tuple[str, Sequence[int]]], window: int
    ) -> list[dict[int, set[str]]]:
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._longest.__getitem__
        )
        # Map each state to the state that represents the last ``window`` words of its n-grams.
        window_states = list(range(len(self._moves)))
        for state in states_by_length:
            if self._longest[self._fallback[state]] >= window:
                window_states[state] = window_states[self._fallback[state]]
        direct_windows: dict[int, dict[int, set[str]]] = {}
        for item_id, words in items:
            length = min(window, len(words))
            for state, match_length in self.walk(words):
                if match_length >= length:
                    direct_windows.setdefault(window_states[state], {}).setdefault(
                        length, set()
                    ).add(item_id)
        windows: list[dict[int, set[str]]] = [{}] * len(self._moves)
        for state in states_by_length:
            inherited = windows[self._fallback[state]]
            windows[state] = (
                inherited | direct_windows[state]
                if state in direct_windows
                else inherited
            )
        return windows
