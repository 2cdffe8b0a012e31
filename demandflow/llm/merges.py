"""Vectorized byte-pair encoding (BPE) using speculation and verification.

A token sequence is the encoding of its word if and only if each adjacent pair is the encoding of its own
characters (Berglund and van der Merwe, NCMA 2023). Tokens are therefore proposed by greedy longest match, all
adjacent pairs are validated in bulk, and only words with an invalid pair fall back to rule-by-rule merging.
"""

import heapq
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from demandflow.llm.texts import sizes_to_offsets

_NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules ``(left, right, merged)`` over token ids, in priority order.

    Words are passed as a flat array of symbols (single-character token ids) with per-word offsets.
    """

    def __init__(
        self, rules: Sequence[tuple[int, int, int]], symbols: Sequence[int], n_ids: int
    ) -> None:
        self._n_ids = n_ids
        self._rules = {
            left * n_ids + right: (rank, merged)
            for rank, (left, right, merged) in enumerate(rules)
        }
        self._pairs = pd.Index(np.fromiter(self._rules, np.int64))
        self._pair_rank = np.array(
            [*(rank for rank, _ in self._rules.values()), _NO_MERGE_RANK]
        )
        # Per token: the rank of the rule that produces it (-1 for a symbol) and its left and right children.
        self._born, self._left, self._right = np.full((3, n_ids), -1)
        self._build_trie(self._proposable(symbols))

    def _proposable(self, symbols: Sequence[int]) -> dict[int, list[int]]:
        """Map each token eligible for greedy matching to its symbols, and record its rank and children.

        A merged token is eligible if exactly one rule produces it, from earlier eligible tokens, and its
        symbols encode back to that token.
        """
        token_symbols = {symbol: [symbol] for symbol in symbols}
        rule_counts = Counter(merged for _, merged in self._rules.values())
        for pair_key, (rank, merged) in sorted(
            self._rules.items(), key=lambda rule: rule[1]
        ):
            left, right = divmod(pair_key, self._n_ids)
            if (
                rule_counts[merged] == 1
                and left in token_symbols
                and right in token_symbols
                and merged not in token_symbols
            ):
                sequence = token_symbols[left] + token_symbols[right]
                if self.merge(sequence) == [merged]:
                    token_symbols[merged] = sequence
                    self._born[merged], self._left[merged], self._right[merged] = (
                        rank,
                        left,
                        right,
                    )
        return token_symbols

    def _build_trie(self, token_symbols: dict[int, list[int]]) -> None:
        """Build the token trie. Node 0 is the root; edge ``e``, keyed by parent and symbol, leads to node ``e + 1``."""
        edges, token_by_node = {}, {}
        for token, sequence in token_symbols.items():
            node = 0
            for symbol in sequence:
                node = edges.setdefault(node * self._n_ids + symbol, len(edges) + 1)
            token_by_node[node] = token
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._token_at = np.array(
            [token_by_node.get(node, -1) for node in range(len(edges) + 1)]
        )

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode each word as a list of token ids."""
        tokens, token_offsets = self.propose(symbols, offsets)
        word_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(token_offsets))
        pairs = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        failed_words = np.unique(
            word_ids[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]
        )

        proposed = pa.LargeListArray.from_arrays(token_offsets, tokens.astype(np.int32))
        sequences = (
            pa.LargeListArray.from_arrays(offsets, symbols)
            .take(failed_words)
            .to_numpy(zero_copy_only=False)
        )
        merged = pa.array(
            [self.merge(sequence.tolist()) for sequence in sequences], proposed.type
        )
        take_indices = np.arange(len(proposed))
        take_indices[failed_words] = len(proposed) + np.arange(len(failed_words))
        return pa.concat_arrays([proposed, merged]).take(take_indices)

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words by greedy longest match and return the flattened tokens with per-word offsets."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        longest_token, longest_end = np.zeros((2, len(symbols)), np.int64)
        # Traverse the trie from every position at once, one level at a time.
        start = end = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(start):
            node = self._edges.get_indexer(node * self._n_ids + symbols[end]) + 1
            end = end + 1
            token = self._token_at[node]
            found = token >= 0
            longest_token[start[found]], longest_end[start[found]] = (
                token[found],
                end[found],
            )
            is_active = (node > 0) & (end < word_end[start])
            start = start[is_active]
            end = end[is_active]
            node = node[is_active]

        is_token_start = np.zeros(len(symbols), bool)
        start = offsets[:-1][offsets[:-1] < offsets[1:]]
        while len(start):
            is_token_start[start] = True
            start = longest_end[start][longest_end[start] < word_end[start]]
        return longest_token[is_token_start], sizes_to_offsets(is_token_start)[offsets]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether the symbols of each pair of eligible tokens encode back to the same two tokens.

        Merges next to the boundary are undone in reverse order. A pair is invalid if the newly adjacent tokens
        have a rule that would have been applied before the undone merge. Ties in rank go to the leftmost
        position.
        """
        is_valid = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pair_ids):
            has_boundary_merge = (
                self._pair_rank[self._pairs.get_indexer(left * self._n_ids + right)]
                < limit
            )
            is_valid[pair_ids[has_boundary_merge]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            is_active = ~has_boundary_merge & (np.maximum(left_rank, right_rank) >= 0)
            pair_ids = pair_ids[is_active]
            left = left[is_active]
            right = right[is_active]
            limit = limit[is_active]
        return is_valid

    def merge(self, symbols: list[int]) -> list[int]:
        """Encode one word with standard BPE: apply the highest-priority rule, leftmost first, until none applies."""
        get_rule = self._rules.get
        n_ids = self._n_ids
        end = len(symbols)
        tokens = list(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        rules = [
            get_rule(left * n_ids + right) for left, right in zip(symbols, symbols[1:])
        ] + [None]
        heap = [(rule, pos) for pos, rule in enumerate(rules) if rule]
        heapq.heapify(heap)
        while heap:
            rule, pos = heapq.heappop(heap)
            if rules[pos] is not rule:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = rule[1], None
            rules[pos] = rules[right_pos] = None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    rules[left] = get_rule(
                        tokens[left] * n_ids + tokens[next_pos[left]]
                    )
                    if rules[left]:
                        heapq.heappush(heap, (rules[left], left))
        return [token for token in tokens if token is not None]
