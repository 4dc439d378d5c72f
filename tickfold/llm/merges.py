"""Byte-pair encoding by dynamic programming over word prefixes, without applying merges.

A token sequence is the encoding of its text if and only if all adjacent pairs are *compatible*:
encoding the pair's text alone yields the same two tokens (Berglund and van der Merwe, 2023). Each
prefix of a word therefore has a unique last token, compatible with the last token of the prefix
preceding it. An automaton with suffix links (Aho and Corasick, 1975) enumerates the tokens ending
at each position, longest first, and the first compatible one is stored. Backtracking from the end
of the word by the stored token lengths yields the encoding in time linear in the word length.

Token ids follow creation order: base symbols first, then one id per merge.
"""

from collections import deque
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

from tickfold.llm.arrays import KeyIndex

_NONE = 2**31 - 1
_PAIR_CACHE_SIZE = 1 << 15

# Words up to this length are vectorized, one symbol per step; rare longer ones are encoded singly.
_SHORT_WORD_SYMBOLS = 32


class _PairTable:
    """Lookup table keyed by integer pairs, with scalar and vectorized access."""

    def __init__(self, entries: dict[int, int]):
        self._entries = entries
        keys = sorted(entries)
        self._index = KeyIndex(np.array(keys, np.int64))
        self._values = np.array([*map(entries.get, keys), _NONE], np.int64)

    def one(self, first: int, second: int) -> int:
        return self._entries.get(first << 32 | second, _NONE)

    def many(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        return self._values[self._index.places(firsts << 32 | seconds)]


class BpeMerges:
    """BPE vocabulary built from ``num_symbols`` base symbols and the ordered merge ``pairs``."""

    def __init__(self, num_symbols: int, pairs: Sequence[tuple[int, int]]):
        self._symbols = num_symbols
        parts = [*zip(range(num_symbols), range(num_symbols)), *pairs]
        self._lefts, self._rights = np.array(parts, np.int64).T.copy()
        self._merged = _PairTable(
            {a << 32 | b: n for n, (a, b) in enumerate(pairs, num_symbols)}
        )
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)

        # A token whose own text encodes differently is unreachable and must not be matched.
        merge_ids = np.arange(num_symbols, len(parts))
        is_valid = self._are_compatible(
            self._lefts[merge_ids], self._rights[merge_ids], merge_ids
        ).tolist()
        token_symbols = [(symbol,) for symbol in range(num_symbols)]
        for (left, right), valid in zip(pairs, is_valid):
            is_reachable = valid and token_symbols[left] and token_symbols[right]
            token_symbols.append(
                token_symbols[left] + token_symbols[right] if is_reachable else ()
            )
        self._sizes = np.fromiter(map(len, token_symbols), np.int64)
        self._matcher = _SuffixAutomaton(token_symbols)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by ``offsets``, returning flat token ids and their offsets."""
        last_tokens = np.zeros(len(symbols), np.int64)
        is_end = np.zeros(len(symbols), bool)
        starts, sizes = offsets[:-1], np.diff(offsets)
        is_short = (sizes > 0) & (sizes <= _SHORT_WORD_SYMBOLS)
        self._fill_side_by_side(last_tokens, symbols, starts[is_short], sizes[is_short])
        active_starts = starts[is_short]
        ends = offsets[1:][is_short] - 1
        while len(ends):
            is_end[ends] = True
            ends = ends - self._sizes[last_tokens[ends]]
            active_starts, ends = (
                active_starts[ends >= active_starts],
                ends[ends >= active_starts],
            )

        for word_idx in np.flatnonzero(sizes > _SHORT_WORD_SYMBOLS):
            start = offsets.item(word_idx)
            end = offsets.item(word_idx + 1) - 1
            last_tokens[start : end + 1] = self._last_tokens(
                symbols[start : end + 1].tolist()
            )
            while end >= start:
                is_end[end] = True
                end -= self._sizes.item(last_tokens.item(end))
        ends = np.flatnonzero(is_end)
        return last_tokens[ends], np.searchsorted(ends, offsets)

    def _last_tokens(self, word: list[int]) -> list[int]:
        """Return the last token of each prefix of a word."""
        token_size = self._sizes.item
        next_shorter = self._matcher.shorter.item
        tokens, state = [], 0
        for symbol in word:
            state = self._matcher.step(state, symbol)
            token = self._matcher.longest.item(state)
            while token_size(token) <= len(tokens) and not self._is_compatible(
                tokens[-token_size(token)], token
            ):
                token = next_shorter(token)
            tokens.append(token)
        return tokens

    def _fill_side_by_side(
        self,
        last_tokens: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Fill ``last_tokens`` in place for a batch of words; a vectorized ``_last_tokens``."""
        states = np.zeros(len(starts), np.int64)
        for depth in range(sizes.max(initial=0)):
            is_active = sizes > depth
            starts = starts[is_active]
            sizes = sizes[is_active]
            positions = starts + depth
            states = self._matcher.step_all(states[is_active], symbols[positions])
            tokens = self._matcher.longest[states]
            while len(positions):
                last_tokens[positions] = tokens
                has_previous = self._sizes[tokens] <= depth
                positions = positions[has_previous]
                tokens = tokens[has_previous]
                incompatible = ~self._are_compatible(
                    last_tokens[positions - self._sizes[tokens]], tokens
                )
                positions = positions[incompatible]
                tokens = self._matcher.shorter[tokens[incompatible]]

    def _test_pair(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible, i.e. no merge applies across their boundary.

        Their merges are undone in reverse order. When a merge applies at two positions, the
        leftmost wins, so a cross-boundary merge also precedes the same merge in the right token.
        """
        rank_limit = _NONE
        while self._merged.one(left, right) >= rank_limit:
            if max(left, right) < self._symbols:
                return True
            if left > right:
                rank_limit, left = left, self._rights.item(left)
            else:
                rank_limit = right + 1
                right = self._lefts.item(right)
        return False

    def _are_compatible(
        self,
        lefts: np.ndarray,
        rights: np.ndarray,
        rank_limit: np.ndarray | int = _NONE,
    ) -> np.ndarray:
        """Vectorized ``_test_pair`` that ignores merges ranked ``rank_limit`` or later."""
        compatible = np.ones(len(lefts), bool)
        pending = np.arange(len(lefts))
        while len(pending):
            compatible[pending] = is_unmerged = (
                self._merged.many(lefts, rights) >= rank_limit
            )
            active = np.flatnonzero(
                is_unmerged & (np.maximum(lefts, rights) >= self._symbols)
            )
            pending = pending[active]
            lefts = lefts[active]
            rights = rights[active]
            split_left = lefts > rights
            rank_limit = np.maximum(lefts, rights + 1)
            lefts = np.where(split_left, self._rights[lefts], lefts)
            rights = np.where(split_left, rights, self._lefts[rights])
        return compatible


class _SuffixAutomaton:
    """Aho-Corasick matcher for tokens ending at the current position. Every symbol must be a token.

    ``longest`` maps a state to its longest match; ``shorter`` maps a token to the next longest.
    """

    def __init__(self, patterns: list[tuple[int, ...]]):
        edges = {}
        children = [[]]
        longest = [_NONE]
        terminal_states = []
        for token, pattern in enumerate(patterns):
            state = 0
            for symbol in pattern:
                child = edges.setdefault(state << 32 | symbol, len(longest))
                if child == len(longest):
                    children[state].append(symbol)
                    children.append([])
                    longest.append(_NONE)
                state = child
            longest[state] = token
            terminal_states.append(state)

        self._edges = _PairTable(edges)
        self._links = np.zeros(len(longest), np.int64)
        queue = deque(self._edges.one(0, symbol) for symbol in children[0])
        while queue:
            state = queue.popleft()
            for symbol in children[state]:
                child = self._edges.one(state, symbol)
                self._links[child] = link = self.step(self._links.item(state), symbol)
                if longest[child] == _NONE:
                    longest[child] = longest[link]
                queue.append(child)
        self.longest = np.array(longest, np.int64)
        self.shorter = self.longest[self._links[terminal_states]]

    def step(self, state: int, symbol: int) -> int:
        while (next_state := self._edges.one(state, symbol)) == _NONE:
            state = self._links.item(state)
        return next_state

    def step_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.empty_like(states)
        pending = np.arange(len(states))
        while len(pending):
            next_states[pending] = targets = self._edges.many(states, symbols[pending])
            pending = pending[targets == _NONE]
            states = self._links[states[targets == _NONE]]
        return next_states
