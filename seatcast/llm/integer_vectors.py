"""Integer quantization of embeddings, and exact k-means iterations on the quantized vectors.

Integer sums are order-independent, so clusters and codebooks are deterministic regardless of
partitioning and task retries.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.arrow import to_matrix

SCALE = 1024


def is_finite_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all of its components are finite."""
    return F.forall(
        vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True)
    ).eqNullSafe(True)


def quantize_vectors(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    """Quantize finite vectors of equal length to ``floor(scale * x)``.

    Raises ``OverflowError`` if a component is so large that a squared distance might not fit in
    63 bits.
    """
    scaled = np.floor(to_matrix(vectors).astype(np.float64) * scale)
    if np.abs(scaled).max(initial=0) >= math.sqrt(2**61 / scaled.shape[1]):
        raise OverflowError(
            f"A component is too large for exact distances at the scale {scale}"
        )
    return scaled.astype(np.int64)


def take_first_vectors(
    points: DataFrame, sort_key: Column, count: int, scale: int
) -> np.ndarray | None:
    """Collect and quantize the first ``count`` vectors by ``sort_key`` (nulls last), then value."""
    first_rows = (
        points.orderBy(sort_key.asc_nulls_last(), "vector")
        .limit(count)
        .select("vector")
        .toArrow()
    )
    return quantize_vectors(first_rows["vector"], scale) if len(first_rows) else None


def sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the element-wise sum of the rows in each of ``num_groups`` groups."""
    order = group_ids.argsort()
    unique_ids, starts = np.unique(group_ids[order], return_index=True)
    totals = np.zeros((num_groups, rows.shape[1]), np.int64)
    totals[unique_ids] = np.add.reduceat(rows[order], starts, axis=0, dtype=np.int64)
    return totals


def run_lloyd_iterations(
    centroids: np.ndarray,
    points: DataFrame,
    aggregate_batch: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    max_iterations: int,
) -> np.ndarray:
    """Repeatedly set each centroid to its points' floored mean. Empty clusters are left unchanged.

    ``aggregate_batch(batch, centroids)`` returns, for each centroid, the element-wise sum of its
    points followed by their count. Each task pre-aggregates its batches, so the data shuffled and
    collected is the size of the centroids. Stops early once an iteration changes no centroid.
    """
    for _ in range(max_iterations):
        totals = _aggregate_cluster_totals(centroids, points, aggregate_batch)
        sums, counts = totals[..., :-1], totals[..., -1:]
        updated = np.where(counts > 0, sums // np.maximum(counts, 1), centroids)
        if np.array_equal(updated, centroids):
            break
        centroids = updated
    return centroids


def _aggregate_cluster_totals(
    centroids: np.ndarray, points: DataFrame, aggregate_batch: Callable
) -> np.ndarray:
    shape = (*centroids.shape[:-1], centroids.shape[-1] + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_totals = sum(
            (aggregate_batch(batch, centroids) for batch in batches),
            np.zeros(shape, np.int64),
        )
        nonzero_indices = np.flatnonzero(partition_totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": partition_totals.take(nonzero_indices)}
        )

    partial_sums = points.mapInArrow(aggregate_partition, "cell long, total long")
    collected = (
        partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.put(collected["cell"].to_numpy(), collected["total"].to_numpy())
    return totals
