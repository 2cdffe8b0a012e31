"""An adaptive context-mixing range coder for token ids.

The ids are split into lanes of equal length. Each lane has its own range coder, and all advance in lockstep,
one id per step, so every operation is vectorized. The lanes share one model, which starts empty and is updated
after each step. The decoder rebuilds the model from the decoded ids, so no table is stored. All arithmetic
uses integers, so results are identical across machines.

The model is a linear mixture of three predictors. Order 0 is the running frequency of each id. Orders 1 and 2
each predict the id that has usually followed the previous one or two ids. Their weights are learned from their
hit rates at the same confidence levels.
"""

import numpy as np

from demandflow.llm.texts import sizes_to_offsets

MAX_VOCABULARY = 1 << 19
IDS_PER_LANE = 500

# Probabilities are 28-bit fixed point: order 0 allocates 2**20 slots, and the three weights sum to 2**8.
_SLOT_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _SLOT_BITS + _WEIGHT_BITS
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1

_ORDER_2_BITS = 18
_CONTEXT_HASH_MULTIPLIER = 0x61C88647
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_N_CONFIDENCE_STATES = 2 << 2 * _CONFIDENCE_BITS
_MAX_REFRESH_INTERVAL = 128


class _MixtureModel:
    """Next-id distribution for each lane: order-0 frequencies plus a point mass on each of two predicted ids.

    Two-row arrays hold order 1 and order 2. Each table entry packs a context's predicted id and its confidence.
    """

    def __init__(self, n_ids: int, n_lanes: int) -> None:
        self._table = np.zeros((1 << _ORDER_2_BITS) + n_ids, np.int32)
        self._contexts = np.empty((2, n_lanes), np.intp)
        self._counts = np.zeros(n_ids, np.int64)
        # Joint hit/miss counts of the two predictors for each confidence state.
        self._outcomes = np.zeros((_N_CONFIDENCE_STATES, 2, 2), np.int64)
        self._new_ids = []
        self._new_outcomes = []
        self._n_steps = 0
        self._last = np.zeros(n_lanes, np.int32)
        self._refresh()
        self._predict(self._last)

    def _refresh(self) -> None:
        """Reallocate slots from the id counts, at least one per id, and recompute weights from the hit/miss counts."""
        n_ids = len(self._counts)
        smoothed_counts = 8 * self._counts + 1
        scaled_cdf = (
            sizes_to_offsets(smoothed_counts)
            * ((1 << _SLOT_BITS) - n_ids)
            // smoothed_counts.sum()
        )
        self._first_slot, self._slot_owner = (scaled_cdf + np.arange(n_ids + 1)).astype(
            np.int32
        ), None
        # When both predictors hit, count it for order 2. A pseudocount of one miss keeps the order-0 weight positive.
        hits = np.array([self._outcomes[:, 0, 1], self._outcomes[:, :, 0].sum(axis=1)])
        self._weights = (
            (hits << _WEIGHT_BITS) // (self._outcomes.sum(axis=(1, 2)) + 1)
        ).astype(np.int32)

    def _predict(self, last_ids: np.ndarray) -> None:
        self._contexts[0] = last_ids + (1 << _ORDER_2_BITS)
        self._contexts[1] = (
            self._last * _CONTEXT_HASH_MULTIPLIER >> 32 - _ORDER_2_BITS ^ last_ids
        ) & (1 << _ORDER_2_BITS) - 1
        entries = _gather(self._table, self._contexts)
        self._last, self._guesses, self._confidences = (
            last_ids,
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        disagree_mask = _less_than_mask(0, self._guesses[0] ^ self._guesses[1])
        self._situation = (
            self._confidences[0] << _CONFIDENCE_BITS | self._confidences[1]
        ) * 2 - disagree_mask
        weights = _gather(self._weights, self._situation)
        self._scale, self._spikes = (1 << _WEIGHT_BITS) - weights[0] - weights[
            1
        ], weights << _SLOT_BITS

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the cumulative probability interval for each lane's id."""
        indices = ids.astype(np.intp)
        first_slot = _gather(self._first_slot, indices)
        next_slot = _gather(self._first_slot[1:], indices)
        mass_lt, mass_le = (
            self._spikes & _less_than_mask(self._guesses, bound)
            for bound in (ids, ids + 1)
        )
        start = self._scale * first_slot + mass_lt[0] + mass_lt[1]
        stop = self._scale * next_slot + mass_le[0] + mass_le[1]
        return start.astype(np.uint64), (stop - start).astype(np.uint64)

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target, subtracting the point masses to find its slot."""
        starts = self._scale * _gather(self._first_slot, self._guesses)
        order_2_lower_mask = _less_than_mask(self._guesses[1], self._guesses[0])
        starts[0] += self._spikes[1] & order_2_lower_mask
        starts[1] += self._spikes[0] & ~order_2_lower_mask
        mass_lt = np.minimum(np.maximum(targets, starts) - starts, self._spikes)
        if self._slot_owner is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._slot_owner = np.repeat(ids, np.diff(self._first_slot))
        return _gather(
            self._slot_owner, (targets - mass_lt[0] - mass_lt[1]) // self._scale
        ).astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        """Update with one step's ids and predict the next. Frequencies and weights refresh at increasing intervals.

        A hit increments a prediction's confidence. A miss decrements it, or replaces the prediction if it is already
        zero. When several lanes share a context, the last write wins.
        """
        diff_bits = self._guesses ^ ids
        miss_mask = _less_than_mask(0, diff_bits)
        confidences = self._confidences + (miss_mask | 1)
        overflow = confidences >> _CONFIDENCE_BITS
        predictions = self._guesses ^ diff_bits & overflow
        self._table.put(
            self._contexts,
            predictions << _CONFIDENCE_BITS | confidences - overflow,
            mode="wrap",
        )

        self._new_ids.append(ids)
        self._new_outcomes.append(
            (self._situation * 2 - miss_mask[0]) * 2 - miss_mask[1]
        )
        self._n_steps += 1
        if len(self._new_ids) >= min(self._n_steps / 2, _MAX_REFRESH_INTERVAL):
            outcomes = np.bincount(
                np.concatenate(self._new_outcomes), minlength=self._outcomes.size
            )
            self._outcomes += outcomes.reshape(self._outcomes.shape)
            self._counts += np.bincount(
                np.concatenate(self._new_ids), minlength=len(self._counts)
            )
            self._new_ids, self._new_outcomes = [], []
            self._refresh()
        self._predict(ids)


def _gather(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in bounds; "wrap" is used only because it is the fastest mode.
    return table.take(indices, axis=-1, mode="wrap")


def _less_than_mask(left: np.ndarray | int, right: np.ndarray) -> np.ndarray:
    """Return -1 (all bits set) where ``left < right``, else 0. Staying in int32 is faster than mixing in booleans."""
    return left - right >> 31


def compress(ids: np.ndarray, n_ids: int) -> bytes:
    """Encode a non-empty array of ids below ``n_ids`` as per-lane word counts followed by the 32-bit words."""
    if not (len(ids) and 0 <= ids.min() and ids.max() < n_ids <= MAX_VOCABULARY):
        raise ValueError(
            f"Expected at least one id, all from 0 to below n_ids, which is at most {MAX_VOCABULARY}"
        )
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    ids_by_step = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    )
    model = _MixtureModel(n_ids, n_lanes)

    # A lane emits at most one word per step, plus two on the final flush. A word may carry into the previous one.
    words, carries = (
        np.zeros(n_lanes * (n_steps + 2), dtype) for dtype in (np.uint32, bool)
    )
    lane_start = np.arange(n_lanes) * (n_steps + 2)
    cursor, carry = lane_start.copy(), np.zeros(n_lanes, bool)
    low, span = np.zeros(n_lanes, np.uint64), np.full(n_lanes, np.iinfo(np.uint64).max)

    def emit(lanes: np.ndarray) -> None:
        positions, values = cursor[lanes], low[lanes]
        words[positions], carries[positions] = values >> _WORD_BITS, carry[lanes]
        cursor[lanes], low[lanes], carry[lanes] = (
            positions + 1,
            values << _WORD_BITS,
            False,
        )
        span[lanes] <<= _WORD_BITS

    for step_ids in (row.astype(np.int32) for row in ids_by_step):
        start, width = model.interval(step_ids)
        unit = span >> _TOTAL_BITS
        start *= unit
        low += start
        carry |= low < start
        np.multiply(unit, width, out=span)
        emit(np.flatnonzero(span <= _WORD_MASK))
        model.learn(step_ids)
    for _ in range(2):
        emit(np.arange(n_lanes))

    lengths = cursor - lane_start
    is_used = (np.arange(n_steps + 2) < lengths[:, None]).ravel()
    emitted = words[is_used]
    carry_indices = np.flatnonzero(carries[is_used])
    while len(carry_indices):
        emitted[carry_indices - 1] += 1
        carry_indices = carry_indices[emitted[carry_indices - 1] == 0] - 1
    return lengths.astype("<u2").tobytes() + emitted.astype("<u4").tobytes()


def decompress(data: bytes, count: int, n_ids: int) -> np.ndarray:
    """Decode ``count`` ids from ``data`` produced by :func:`compress`."""
    n_lanes, n_steps = _compute_lane_shape(count)
    cursor = sizes_to_offsets(np.frombuffer(data, "<u2", n_lanes))[:-1]
    words = np.frombuffer(data, "<u4", offset=2 * n_lanes).astype(np.uint32)
    model = _MixtureModel(n_ids, n_lanes)
    ids_by_step = np.empty((n_steps, n_lanes), np.min_scalar_type(n_ids))

    # The code value is stored relative to the lower bound of the range.
    code = words[cursor].astype(np.uint64) << _WORD_BITS | words[cursor + 1]
    span = np.full(n_lanes, np.iinfo(np.uint64).max)
    cursor += 2
    for row in ids_by_step:
        unit = span >> _TOTAL_BITS
        row[:] = step_ids = model.locate((code // unit).astype(np.int32))
        start, width = model.interval(step_ids)
        code -= unit * start
        span = unit * width
        lanes = np.flatnonzero(span <= _WORD_MASK)
        positions = cursor[lanes]
        code[lanes], cursor[lanes] = (
            code[lanes] << _WORD_BITS | words[positions],
            positions + 1,
        )
        span[lanes] <<= _WORD_BITS
        model.learn(step_ids)
    return ids_by_step.T.ravel()[:count]


def _compute_lane_shape(count: int) -> tuple[int, int]:
    """Return ``(n_lanes, n_steps)`` for ``count`` ids. The last lane is padded."""
    n_lanes = -(-count // IDS_PER_LANE)
    return n_lanes, -(-count // n_lanes)
