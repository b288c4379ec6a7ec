"""Vectorized byte-pair encoding (BPE) using speculation and verification.

Greedy longest match proposes each word's tokens. A proposal is the correct encoding if and only if
all adjacent token pairs are compatible, meaning that encoding a pair's text yields the same pair.
All pairs are checked in one batch, and only words that fail fall back to pairwise merging.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from evenkeel.llm.ragged import lengths_to_offsets, lengths_to_row_indices

_NONE = -1


class MergeTable:
    """BPE merges for a vocabulary of ``size`` ids, as (left, right, merged) rows in rank order.

    An id that no merge produces is a base symbol. As in a trained vocabulary, every other id must
    come from exactly one merge, which ranks after the merges that produce its inputs and is the
    one that BPE would apply to the token's own text.
    """

    def __init__(self, merges: np.ndarray, size: int):
        self._merges, self._size = merges, size
        left, right, merged = merges.T
        ranks = np.arange(len(merges))
        self._pairs = pd.Index(left * size + right)
        self._born = np.full(size, _NONE)
        self._born[merged] = ranks
        in_order = (self._born[merged] == ranks) & (
            self._born[merges[:, :2]].max(axis=1) < ranks
        )
        if not (in_order.all() and self._unmerged_before(left, right, ranks).all()):
            raise ValueError(
                "the merges are not in the order in which training makes them"
            )
        self._edges, self._token_at = self._trie()

    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build the vocabulary trie and return its edges and the token at each state.

        Edges are keyed by state and symbol. Edge n leads to state n + 1.
        """
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self._born == _NONE).tolist()
        }
        for left, right, merged in self._merges.tolist():
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        edges, final_states = {}, []
        for symbols in token_symbols.values():
            state = 0
            for symbol in symbols:
                state = edges.setdefault(state * self._size + symbol, len(edges) + 1)
            final_states.append(state)
        token_at = np.full(len(edges) + 1, _NONE)
        token_at[final_states] = list(token_symbols)
        return pd.Index(list(edges)), token_at

    def encode(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode words given as flat symbols and lengths, returning their tokens in word order."""
        tokens, word_ids = self.propose(symbols, lengths)
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        failed = np.zeros(len(lengths), bool)
        failed[
            word_ids[pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]]
        ] = True
        verified = ~failed[word_ids]
        fallback = failed.repeat(lengths)
        parts = [(tokens[verified], word_ids[verified])]
        parts += self._merged_exactly(
            symbols[fallback], lengths_to_row_indices(lengths)[fallback]
        )
        tokens, word_ids = map(np.concatenate, zip(*parts))
        return tokens[np.argsort(word_ids, kind="stable")]

    def _merged_exactly(
        self, tokens: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Repeatedly merge each word's lowest-ranked pair, yielding words once fully merged."""
        no_rank = len(self._merges)
        while len(tokens):
            ranks = np.append(
                self._pairs.get_indexer(tokens[:-1] * self._size + tokens[1:]), _NONE
            )
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            ranks[ranks == _NONE] = ranks[starts - 1] = no_rank
            best = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(word_ids))
            )
            active = best < no_rank
            yield tokens[~active], word_ids[~active]
            idx = np.flatnonzero(active & (ranks == best))
            # Pairs overlap in a run of identical tokens, so merge every other pair from the left.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(idx, prepend=-2) > 1, idx, 0)
            )
            idx = idx[(idx - run_starts) % 2 == 0]
            tokens[idx], active[idx + 1] = self._merges[ranks[idx], 2], False
            tokens = tokens[active]
            word_ids = word_ids[active]

    def propose(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the greedy longest-match tokens and the word index of each token."""
        offsets = lengths_to_offsets(lengths)
        word_ids = lengths_to_row_indices(lengths)
        word_end = offsets[1:][word_ids]
        longest = symbols.copy()
        match_end = np.arange(1, len(symbols) + 1)
        start = end = np.arange(len(symbols))
        state = np.zeros(len(symbols), np.int64)
        while len(start):
            state = self._edges.get_indexer(state * self._size + symbols[end]) + 1
            end = end + 1
            matched = self._token_at[state] != _NONE
            longest[start[matched]] = self._token_at[state[matched]]
            match_end[start[matched]] = end[matched]
            active = (state > 0) & (end < word_end[start])
            start = start[active]
            end = end[active]
            state = state[active]
        selected = np.zeros(len(symbols), bool)
        start = offsets[:-1][lengths > 0]
        while len(start):
            selected[start] = True
            start = match_end[start][match_end[start] < word_end[start]]
        return longest[selected], word_ids[selected]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its own text."""
        return self._unmerged_before(left, right, np.full(len(left), len(self._merges)))

    def _unmerged_before(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``rank_limit`` crosses each token pair's boundary.

        Undoes the merges that built the two tokens, latest first. At each step, the tokens next to
        the boundary must not have a merge that would precede the one just undone.
        """
        valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            rank = self._pairs.get_indexer(left * self._size + right)
            valid[pair_idx] = (rank == _NONE) | (rank >= rank_limit)
            latest = np.maximum(self._born[left], self._born[right])
            active = valid[pair_idx] & (latest != _NONE)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            latest = latest[active]
            on_right = self._born[right] == latest
            left = np.where(on_right, left, self._merges[latest, 1])
            right = np.where(on_right, self._merges[latest, 0], right)
            # Equal-rank merges apply left to right, so a boundary merge precedes one on the right.
            rank_limit = latest + on_right
        return valid
