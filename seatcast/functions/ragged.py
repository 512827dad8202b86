"""NumPy helpers for ragged arrays and cache-sized chunking, for use on executors."""

from collections.abc import Iterator

import numpy as np


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Run ``take`` without bounds checks, which is twice as fast. The indices must be valid."""
    return values.take(indices, axis, mode="wrap")


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.add.accumulate(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given segment lengths, return each element's segment id and its index within the segment."""
    segment_ids = np.arange(len(counts)).repeat(counts)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - counts_to_offsets(counts)[segment_ids],
    )


def iter_cache_slices(
    num_rows: int, width: int, max_elements: int = 1 << 15
) -> Iterator[slice]:
    """Yield cache-sized row slices of up to ``max_elements`` elements, but at least one row."""
    step = max(1, max_elements // max(width, 1))
    return (slice(start, start + step) for start in range(0, num_rows, step))
