"""NumPy helpers for ragged arrays and hashing, for use on executors."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The 64-bit golden ratio and the two multipliers of the SplitMix64 finaliser.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment id and its index within the segment."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def iter_weighted_slices(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose weight exceeds the budget by less than their last item's."""
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(weights)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct integers in ascending order and their counts."""
    return np.unique(values, return_counts=True)


def count_distinct_batches(
    batches: Iterable[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``distinct`` over one or more batches, keeping memory close to the result size."""
    partials = []
    for batch in batches:
        partials.append(distinct(batch))
        if sum(len(values) for values, _ in partials[1:]) > len(partials[0][0]):
            partials = [_merge_value_counts(partials)]
    return _merge_value_counts(partials) if len(partials) > 1 else partials[0]


def _merge_value_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    values, counts = map(np.concatenate, zip(*partials))
    order = values.argsort(kind="stable")
    values = values[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    return values[starts], np.add.reduceat(counts[order], starts)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(
    values: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice
) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each span ``values[start:end]``."""
    size = len(values) + 1
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(size, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    # Scale every span to the same power of the base so its hash does not depend on its position.
    hashes = (prefix_sums[end] - prefix_sums[start]) * powers[::-1][start]
    return mix_hash64(hashes * np.uint64(pow(_HASH_BASE, -size, 1 << 64)))
