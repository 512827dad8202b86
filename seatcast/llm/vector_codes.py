"""Embedding compression to one byte per subvector: product quantisation with equal-average search.

The nearest-neighbour search follows Guan and Kamel (1992). If the sums of two ``d``-dimensional
vectors differ by ``g``, their squared distance is at least ``g**2 / d``. The search sorts the
codebook by sum, starts at the subvector's sum and expands in both directions. It prunes a direction
only when that lower bound strictly exceeds the best distance so far, so ties are still evaluated
and the result is exact.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.arrow import to_list_array
from seatcast.llm.arrays import get_binary_buffers
from seatcast.llm.frames import with_struct_fields
from seatcast.llm.integer_vectors import (
    SCALE,
    take_first_vectors,
    is_finite_vector,
    run_lloyd_iterations,
    quantize_vectors,
    sum_by_group,
)

MAX_CODEBOOK_ENTRIES = 256
# Number of codebook entries evaluated per search step, vectorised over many subvectors.
ENTRIES_PER_STEP = 16


@dataclass(frozen=True)
class CodebookMatches:
    """Nearest entry and squared distance per subvector, and the number of distances computed."""

    index: np.ndarray
    distance: np.ndarray
    measured: int


def _select_exact_dtype(parts: np.ndarray, entries: np.ndarray) -> type:
    """Return the fastest dtype that represents any squared difference of sums exactly."""
    max_sum_diff = (
        2 * parts.shape[1] * int(max(np.abs(parts).max(), np.abs(entries).max(), 1))
    )
    return (
        np.float64
        if max_sum_diff < 1 << 26
        else np.int64 if max_sum_diff < 1 << 31 else object
    )


def find_nearest_entries(parts: np.ndarray, entries: np.ndarray) -> CodebookMatches:
    """Find the nearest codebook entry for each integer subvector, breaking ties by lowest index."""
    dimension = parts.shape[1]
    dtype = _select_exact_dtype(parts, entries)
    sum_order = parts.sum(axis=1).argsort()
    parts, entries = parts[sum_order].astype(dtype), entries.astype(dtype)
    sums = parts.sum(axis=1)
    sq_norms = (parts * parts).sum(axis=1)
    entry_sums = entries.sum(axis=1)
    entry_sq_norms = (entries * entries).sum(axis=1)
    split_points = range(ENTRIES_PER_STEP, len(entries), ENTRIES_PER_STEP)
    chunks = [np.sort(chunk) for chunk in np.split(entry_sums.argsort(), split_points)]
    min_sums = [entry_sums[chunk].min() for chunk in chunks]
    max_sums = [entry_sums[chunk].max() for chunk in chunks]

    def search_chunk(rows: np.ndarray, chunk: int) -> tuple[np.ndarray, np.ndarray]:
        partial_dists = (
            parts[rows] @ (-2 * entries[chunks[chunk]].T)
            + entry_sq_norms[chunks[chunk]]
        )
        nearest = partial_dists.argmin(axis=1)
        return (
            chunks[chunk][nearest],
            partial_dists[np.arange(len(rows)), nearest] + sq_norms[rows],
        )

    best_idx = np.empty(len(parts), np.int64)
    best_dist = np.empty(len(parts), dtype)
    num_distances = 0
    for initial_chunk, (start, end) in enumerate(
        pairwise([0, *sums.searchsorted(min_sums[1:]), len(parts)])
    ):
        active_rows = dict.fromkeys((-1, 1), np.arange(start, end))
        best_idx[start:end], best_dist[start:end] = search_chunk(
            active_rows[1], initial_chunk
        )
        num_distances += (end - start) * len(chunks[initial_chunk])
        for radius, direction in product(range(1, len(chunks)), active_rows):
            rows, chunk = active_rows[direction], initial_chunk + direction * radius
            if not (len(rows) and 0 <= chunk < len(chunks)):
                continue
            sum_diff = sums[rows] - (min_sums if direction > 0 else max_sums)[chunk]
            active_rows[direction] = rows = rows[
                sum_diff * sum_diff <= dimension * best_dist[rows]
            ]
            idx, dist = search_chunk(rows, chunk)
            is_better = (dist < best_dist[rows]) | (
                (dist == best_dist[rows]) & (idx < best_idx[rows])
            )
            best_idx[rows[is_better]], best_dist[rows[is_better]] = (
                idx[is_better],
                dist[is_better],
            )
            num_distances += len(rows) * len(chunks[chunk])
    input_order = sum_order.argsort()
    return CodebookMatches(
        best_idx[input_order],
        best_dist[input_order].astype(np.int64),
        int(num_distances),
    )


@dataclass(frozen=True)
class Codebooks:
    """Codebook ``entries`` indexed by subspace, entry and component, in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int = SCALE

    @property
    def dimensions(self) -> int:
        """The length of the vectors that these codebooks compress."""
        return self.entries.shape[0] * self.entries.shape[2]

    def search(self, vectors: pa.Array) -> list[tuple[np.ndarray, CodebookMatches]]:
        """Return the quantised subvectors and their nearest entries for each subspace."""
        parts = np.split(
            quantize_vectors(vectors, self.scale), len(self.entries), axis=1
        )
        return [
            (part, find_nearest_entries(part, codebook))
            for part, codebook in zip(parts, self.entries)
        ]


def fit_codebooks(
    df: DataFrame,
    parts: int = 4,
    entries: int = MAX_CODEBOOK_ENTRIES,
    iterations: int = 4,
    scale: int = SCALE,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Codebooks:
    """Fit one codebook for each of ``parts`` equal-sized subspaces, using all vectors.

    Components are quantised to ``floor(scale * x)``. Entries are initialised from the vectors with
    the smallest ids; null ids sort last and ties are broken by vector. Each iteration sets an entry
    to the floor of the mean of its assigned subvectors, or leaves it unchanged if it has none.

    Null vectors and vectors with a null or non-finite component are ignored. If lengths differ,
    only vectors of the most common length divisible by ``parts`` are used, with ties going to the
    shorter length. Empty vectors are always ignored, and rows are not deduplicated. With fewer
    vectors than ``entries`` there is one entry per vector, so empty input gives empty codebooks.
    """
    if not 0 < entries <= MAX_CODEBOOK_ENTRIES:
        raise ValueError(f"A codebook has 1 to {MAX_CODEBOOK_ENTRIES} entries")
    vectors_df = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    vectors_df = vectors_df.where(is_finite_vector(F.col("vector"))).withColumn(
        "length", F.size("vector")
    )
    length_counts_df = (
        vectors_df.where(f"length > 0 AND length % {parts} = 0")
        .groupBy("length")
        .count()
    )
    if (
        most_common := length_counts_df.orderBy(F.desc("count"), "length").first()
    ) is None:
        return Codebooks(np.empty((parts, 0, 0), np.int64), scale)
    vectors_df = vectors_df.where(F.col("length") == most_common.length)
    initial_entries = np.stack(
        np.split(
            take_first_vectors(vectors_df, F.col("id"), entries, scale), parts, axis=1
        )
    )
    return Codebooks(
        run_lloyd_iterations(
            initial_entries,
            vectors_df.select("vector"),
            partial(_compute_codebook_totals, scale),
            iterations,
        ),
        scale,
    )


def _compute_codebook_totals(
    scale: int, batch: pa.RecordBatch, entries: np.ndarray
) -> np.ndarray:
    totals = [
        sum_by_group(
            matches.index, np.c_[part, np.ones(len(part), np.int64)], entries.shape[1]
        )
        for part, matches in Codebooks(entries, scale).search(batch["vector"])
    ]
    return np.stack(totals)


def compress(
    df: DataFrame, codebooks: Codebooks, vector_col: str = "embedding"
) -> DataFrame:
    """Add each vector's ``code`` (one byte per subvector) and squared ``error`` in scaled integers.

    Ties between entries go to the lowest index. A row is dropped if its vector is null, does not
    match the codebook dimensions or has a null or non-finite component. Existing ``code`` and
    ``error`` columns are overwritten; all other columns pass through.
    """
    vector = F.col(vector_col)
    is_valid = (
        (F.size(vector) == codebooks.dimensions)
        & (F.size(vector) > 0)
        & is_finite_vector(vector)
    )

    @F.arrow_udf("code binary, error long")
    def encode(vectors: pa.Array) -> pa.Array:
        part_matches = [matches for _, matches in codebooks.search(vectors)]
        codes = np.stack([matches.index for matches in part_matches], axis=1).astype(
            np.uint8
        )
        code = pa.Array.from_buffers(
            pa.binary(len(part_matches)), len(codes), [None, pa.py_buffer(codes)]
        )
        error = sum(matches.distance for matches in part_matches)
        return pa.record_batch(
            {"code": code.cast(pa.binary()), "error": error}
        ).to_struct_array()

    return with_struct_fields(df.where(is_valid), encode(vector))


def decode_vector(code: Column | str, codebooks: Codebooks) -> Column:
    """Reconstruct the approximate vector from a code. Null codes decode to null."""

    @F.arrow_udf("array<double>")
    def decode(codes: pa.Array) -> pa.Array:
        num_parts = len(codebooks.entries)
        entry_indices = get_binary_buffers(codes.drop_null())[0].reshape(-1, num_parts)
        # Components were floored, so the midpoint of the quantisation step is the best estimate.
        vectors = (
            codebooks.entries[np.arange(num_parts), entry_indices] + 0.5
        ) / codebooks.scale
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        take_indices = pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        return to_list_array(
            vectors.reshape(len(entry_indices), codebooks.dimensions)
        ).take(take_indices)

    return decode(code)
