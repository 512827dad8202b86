"""K-means clustering of embeddings, with distances computed on bit planes.

Components are two's complement integers. Plane ``p`` of a vector packs bit ``p`` of 64 components
into one word and has weight ``2**p``; the sign plane's weight is negated. A dot product is then
the sum, over all pairs of planes, of both weights times the popcount of their bitwise AND. The
arithmetic is exact, and a packed unit vector takes about a third of the space it would as floats.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.frames import stage, with_struct_fields
from seatcast.llm.integer_vectors import (
    SCALE,
    take_first_vectors,
    is_finite_vector,
    run_lloyd_iterations,
    quantize_vectors,
)

WORD_BITS = 64
# Vectors per packed block, chosen so that pairwise plane operations fit in the CPU cache.
BLOCK_VECTORS = 1024


@dataclass(frozen=True)
class BitPlanes:
    """Bit-packed integer vectors; ``words`` is indexed by plane, 64-component chunk and vector."""

    words: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "BitPlanes":
        """Pack vectors into the minimum number of planes needed for their largest component."""
        num_planes = int(np.maximum(vectors, ~vectors).max()).bit_length() + 1
        padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % WORD_BITS)])
        plane_bits = (padded & (1 << plane) != 0 for plane in range(num_planes))
        return cls(
            np.stack(
                [
                    np.packbits(bits, 1, "little").view(np.uint64).T
                    for bits in plane_bits
                ]
            )
        )

    @property
    def weights(self) -> np.ndarray:
        """The two's complement weight of each plane."""
        weights = 1 << np.arange(len(self.words))
        weights[-1] *= -1
        return weights

    def dot(self, other: "BitPlanes") -> np.ndarray:
        """Compute row-wise dot products with ``other``, broadcasting if it has a single vector."""
        total = 0
        for weight, plane in zip(other.weights, other.words):
            popcounts = np.bitwise_count(self.words & plane)
            total += weight * np.einsum("p,pwv->v", self.weights, popcounts)
        return total

    def nearest(self, centroids: "BitPlanes") -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid index (lowest on ties) and squared distance."""
        centroid_words = np.split(centroids.words, centroids.words.shape[2], axis=2)
        dot_products = np.stack(
            [self.dot(BitPlanes(words)) for words in centroid_words]
        )
        distances = (
            self.dot(self) + centroids.dot(centroids)[:, None] - 2 * dot_products
        )
        return distances.argmin(axis=0), distances.min(axis=0)

    def total(self, mask: np.ndarray) -> np.ndarray:
        """Sum the selected vectors component-wise by counting the set bits at each position."""
        words = np.ascontiguousarray(self.words[:, :, mask].transpose(2, 0, 1))
        bits = np.unpackbits(words.view(np.uint8), axis=2, bitorder="little")
        return self.weights @ bits.sum(axis=0, dtype=np.int32)


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids ordered by cluster id, with components in units of ``1 / scale``."""

    vectors: np.ndarray
    scale: int = SCALE


def _is_valid_vector(vector: Column, dimensions: int) -> Column:
    return (F.size(vector) == dimensions) & is_finite_vector(vector)


def _blocks(vectors: pa.Array, scale: int) -> Iterator[BitPlanes]:
    for start in range(0, len(vectors), BLOCK_VECTORS):
        yield BitPlanes.of(
            quantize_vectors(vectors[start : start + BLOCK_VECTORS], scale)
        )


def fit_centroids(
    df: DataFrame,
    clusters: int = 8,
    max_iter: int = 10,
    dimensions: int = WORD_BITS,
    scale: int = SCALE,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Centroids:
    """Fit k-means on all vectors of length ``dimensions``, quantized as ``floor(scale * x)``.

    Centroids are initialised to the vectors with the smallest SHA-256 of ``<seed>:<id>``; null ids
    sort last and ties are broken by vector. Each iteration sets a centroid to the floor of its
    cluster's mean, or leaves it unchanged if the cluster is empty. The bit planes are packed and
    staged once, then reused across iterations.

    Vectors that are null, have the wrong length or contain a null or non-finite component are
    ignored. Duplicate rows are counted separately. With fewer vectors than ``clusters``, there is
    one centroid per vector, so empty input gives no centroids.
    """
    points = df.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    points = points.where(_is_valid_vector(F.col("vector"), dimensions))
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    if (
        initial_centroids := take_first_vectors(points, sort_key, clusters, scale)
    ) is None:
        return Centroids(np.empty((0, dimensions), np.int64), scale)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in _blocks(batch["vector"], scale):
                words = block.words
                yield pa.record_batch(
                    {"shape": [list(words.shape)], "words": [words.tobytes()]}
                )

    packed = stage(
        points.select("vector").mapInArrow(
            pack_batches, "shape array<long>, words binary"
        )
    )
    return Centroids(
        run_lloyd_iterations(
            initial_centroids, packed, _compute_cluster_totals, max_iter
        ),
        scale,
    )


def _compute_cluster_totals(
    packed: pa.RecordBatch, centroids: np.ndarray
) -> np.ndarray:
    num_clusters, dimensions = centroids.shape
    centroid_planes = BitPlanes.of(centroids)
    totals = np.zeros((num_clusters, dimensions + 1), np.int64)
    for shape, words in zip(packed["shape"].to_pylist(), packed["words"]):
        block = BitPlanes(np.frombuffer(words.as_buffer(), np.uint64).reshape(shape))
        assignments, _ = block.nearest(centroid_planes)
        totals[:, -1] += np.bincount(assignments, minlength=num_clusters)
        for cluster in np.unique(assignments):
            totals[cluster, :-1] += block.total(assignments == cluster)[:dimensions]
    return totals


def assign_clusters(
    df: DataFrame, centroids: Centroids, vector_col: str = "embedding"
) -> DataFrame:
    """Add each vector's nearest ``cluster`` and its squared ``distance``, in quantized units.

    Ties go to the lowest cluster id. Rows with vectors that ``fit_centroids`` would ignore are
    dropped, and all rows are dropped if there are no centroids. Other columns pass through, but
    existing ``cluster`` and ``distance`` columns are overwritten.
    """
    is_valid = _is_valid_vector(F.col(vector_col), centroids.vectors.shape[1])

    @F.arrow_udf("cluster int, distance long")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        centroid_planes = BitPlanes.of(centroids.vectors)
        block_results = (
            block.nearest(centroid_planes)
            for block in _blocks(vectors, centroids.scale)
        )
        cluster, distance = map(np.concatenate, zip(*block_results))
        fields = {"cluster": cluster.astype(np.int32), "distance": distance}
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(
        df.where(is_valid & F.lit(len(centroids.vectors) > 0)), find_nearest(vector_col)
    )
