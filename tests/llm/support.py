"""Synthetic text generators and brute-force reference helpers for the corpus operator tests."""

import hashlib
import math
import random
import tracemalloc
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yi zo".split()
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    None,
    [],
    *([0.5] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)),
]


def words(num_words: int, seed: object) -> list[str]:
    """Generate random synthetic words with few duplicates."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object) -> str:
    """Generate a string of `num_words` space-separated synthetic words."""
    return " ".join(words(num_words, seed))


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace `num_edits` randomly chosen words in the text with synthetic words."""
    tokens = text.split()
    rng = random.Random(str(seed))
    for index, word in zip(
        rng.sample(range(len(tokens)), num_edits), words(num_edits, ("new", seed))
    ):
        tokens[index] = word
    return " ".join(tokens)


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add constant "x" columns whose names conflict with those an operator uses itself."""
    return df.withColumns(dict.fromkeys(column_names, F.lit("x")))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_k_means(points: np.ndarray, centroids: np.ndarray, rounds: int) -> tuple:
    """Run brute-force integer k-means; return the centroids, assignments and squared distances."""
    centroids = centroids.copy()
    for remaining_rounds in range(rounds, -1, -1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        for cluster in set(assignments) if remaining_rounds else ():
            centroids[cluster] = (
                points[assignments == cluster].sum(axis=0)
                // (assignments == cluster).sum()
            )
    return centroids, assignments, distances.min(axis=1)


def sha256_of_ints(values: np.ndarray) -> str:
    """Return the SHA-256 hex digest of the integers as a comma-separated decimal string."""
    return hashlib.sha256(
        ",".join(map(str, values.ravel().tolist())).encode()
    ).hexdigest()
