"""Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, CVPR 2012).

Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // n_blocks`` bits in at least
one block. Looking up every such variant of every block therefore finds all fingerprints within the radius.
"""

from itertools import combinations, pairwise

import numpy as np

from demandflow.llm.texts import concat_ranges

_BITS = 64
_N_BLOCKS = 6
_BLOCK_BITS = -(-_BITS // _N_BLOCKS)
_LOOKUP_BATCH_SIZE = 1 << 16


class HammingIndex:
    """Index for Hamming distance search among fingerprints with the same integer group id."""

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, radius: int
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        boundaries = [block * _BITS // _N_BLOCKS for block in range(_N_BLOCKS + 1)]
        widths = [stop - start for start, stop in pairwise(boundaries)]
        self._shifts = np.array(boundaries[:-1], np.uint64)
        self._masks = np.array([(1 << width) - 1 for width in widths], np.uint64)
        variants = [
            (block, sum(1 << bit for bit in flipped))
            for block, width in enumerate(widths)
            for n_flipped in range(radius // _N_BLOCKS + 1)
            for flipped in combinations(range(width), n_flipped)
        ]
        self._variant_block, self._variant_bits = np.array(variants).T

        keys = self._block_keys(fingerprints, groups).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._entries = order // _N_BLOCKS

    def _block_keys(self, fingerprints: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return an (n_fingerprints, n_blocks) array of keys, each packing the group, block index and block bits."""
        bits = (fingerprints[:, None] >> self._shifts & self._masks).astype(np.int64)
        return (
            groups[:, None] * _N_BLOCKS + np.arange(_N_BLOCKS)
        ) << _BLOCK_BITS | bits

    def within_radius(
        self, fingerprints: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and entry indices of all same-group fingerprint pairs within the radius."""
        n_variants = len(self._variant_bits)
        n_entries = len(self._fingerprints)
        pairs = [np.empty(0, np.int64)]
        batch_size = max(1, _LOOKUP_BATCH_SIZE // n_variants)
        for offset in range(0, len(fingerprints), batch_size):
            keys = self._block_keys(
                fingerprints[offset : offset + batch_size],
                groups[offset : offset + batch_size],
            )
            probe_keys = (keys[:, self._variant_block] ^ self._variant_bits).ravel()
            starts = np.searchsorted(self._keys, probe_keys)
            stops = np.searchsorted(self._keys, probe_keys, "right")
            query_indices = np.repeat(
                offset + np.arange(len(probe_keys)) // n_variants, stops - starts
            )
            entry_indices = self._entries[concat_ranges(starts, stops)]
            is_match = (
                np.bitwise_count(
                    fingerprints[query_indices] ^ self._fingerprints[entry_indices]
                )
                <= self._radius
            )
            pairs.append(
                np.unique(query_indices[is_match] * n_entries + entry_indices[is_match])
            )
        return np.divmod(np.concatenate(pairs), n_entries)
