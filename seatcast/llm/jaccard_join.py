"""Chosen Path Jaccard self-join on word shingles (Christiani, Pagh and Sivertsen, 2018).

1. Each distinct text is hashed to a MinHash signature of 128 tokens.
2. A *run* partitions all signatures recursively. Each bucket samples about ``1 / threshold`` token
   positions, and the signatures that share the token at one of them form a child bucket.
3. Signatures in small buckets are compared by brute force. Runs are repeated until a pair exactly
   at the threshold is found with the requested probability.
4. Candidate pairs are grouped into connected components. Each is verified once on its exact shingle
   sets, in tiles, so every link is exact and is counted once regardless of how many runs found it.

Exact duplicates, and near duplicates close to a common original, take linear time however many
there are. For the remaining texts in a component, exact link counts need a quadratic number of
comparisons. These are distributed over tasks of bounded size, and no pair is emitted from a task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm import links
from seatcast.llm.arrays import (
    get_binary_buffers,
    distinct,
    expand_counts,
    counts_to_offsets,
    mix_hash64,
)
from seatcast.llm.frames import (
    left_join_null_safe,
    digest,
    map_groups,
    stage,
    utf8_bytes,
)
from seatcast.llm.links import Tally, get_tile_ranges
from seatcast.llm.text import Words, iter_text_chunks
from seatcast.runtime import union_by_name

NUM_MINHASHES = 128
_TILE_BYTES = 3 << 20
_CHUNK_SIZE = 256
# Shingles in more than this fraction of a tile's texts are cheaper to count by matrix product.
_DENSITY_THRESHOLD = 1 / 32


@dataclass(frozen=True)
class ChosenPathConfig:
    """Similarity threshold and search parameters for the Chosen Path join.

    ``recall`` is the minimum probability of finding a pair exactly at the threshold; more similar
    pairs are more likely to be found. Each entry of ``levels`` is the number of splits before
    bucket sizes are next checked. Buckets still larger than ``bucket_limit`` at the end are
    compared exhaustively, in tiles of about ``tile_rows`` texts per side.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    levels: tuple[int, ...] = (4, 4)
    bucket_limit: int = 128
    tile_rows: int = 1536
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    def _agreement_odds(self) -> np.ndarray:
        """Return the probabilities that a pair at the threshold shares 0, 1, 2, ... tokens."""
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        match_counts = range(NUM_MINHASHES + 1)
        return np.array(
            [
                math.comb(NUM_MINHASHES, k)
                * p_match**k
                * p_mismatch ** (NUM_MINHASHES - k)
                for k in match_counts
            ]
        )

    @property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair; uses 10% of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    @property
    def runs(self) -> int:
        """Minimum number of runs needed to reach the target recall."""
        p_extra_branch, branches = math.modf(1 / self.threshold)
        match_rate, p_collision = (
            np.arange(self.least_agreement, NUM_MINHASHES + 1) / NUM_MINHASHES,
            1.0,
        )
        for _ in range(sum(self.levels)):
            p_collision = 1 - (1 - match_rate * p_collision) ** branches * (
                1 - p_extra_branch * match_rate * p_collision
            )
        match_pmf = self._agreement_odds()[self.least_agreement :]
        if match_pmf[p_collision > 0].sum() <= self.recall:
            raise ValueError("The threshold is too low for this recall")
        return next(
            n
            for n in count(1)
            if match_pmf @ (1 - (1 - p_collision) ** n) >= self.recall
        )


def cluster_by_jaccard(
    docs: DataFrame,
    search: ChosenPathConfig = ChosenPathConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents by linking pairs whose word shingles meet the Jaccard threshold.

    Adds ``n_links`` (the number of other rows linked directly), ``class_id`` (the smallest id in
    the row's connected component) and ``class_size``.

    Text is split on whitespace and lowercased. A text shorter than one shingle is treated as a
    single shingle, so null, empty and blank texts link only to each other. Duplicate rows are
    linked like any other exact duplicates. Null ids are ignored in ``class_id``, which is null only
    if all ids in the cluster are null.
    """
    clusters = _compute_duplicate_clusters(docs, search, id_col, text_col).drop("leads")
    return left_join_null_safe(docs, clusters, digest=digest(utf8_bytes(text_col)))


def drop_near_duplicates(
    docs: DataFrame,
    search: ChosenPathConfig = ChosenPathConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each ``cluster_by_jaccard`` cluster."""
    representatives = _compute_duplicate_clusters(docs, search, id_col, text_col).where(
        "leads"
    )
    keys_to_keep = stage(
        representatives.select(_salted_join_key(F.col("class_id"), F.col("digest")))
    )
    join_key = _salted_join_key(F.col(id_col), digest(utf8_bytes(text_col)))
    rows = docs.select(join_key, F.struct("*").alias("row")).dropDuplicates(["key"])
    return rows.join(keys_to_keep, "key", "left_semi").select("row.*")


def _salted_join_key(doc_id: Column, text_digest: Column) -> Column:
    """Salt the text digest with the id so that heavily duplicated texts do not skew the join."""
    return F.concat(
        text_digest, F.xxhash64(doc_id).cast("string").cast("binary")
    ).alias("key")


def _compute_duplicate_clusters(
    docs: DataFrame, search: ChosenPathConfig, id_col: str, text_col: str
) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), utf8_bytes(text_col).alias("text"))
    rows = rows.withColumn("digest", digest(F.col("text")))
    features = {
        "tokens": _minhash_signature(F.col("text"), search),
        "bytes": F.length("text"),
    }
    nodes = links.build_distinct_nodes(rows.withColumns(features), *features)
    components = links.connected_components(
        _find_candidate_edges(nodes.select("node", "tokens"), search)
    )
    return links.build_duplicate_clusters(
        nodes, _verify_candidates(components, nodes, rows, search)
    )


def _minhash_signature(text: Column, search: ChosenPathConfig) -> Column:
    """Compute a MinHash signature, one byte per token; match rates estimate Jaccard similarity."""
    multipliers = (
        np.random.default_rng(search.seed).integers(
            1 << 32, size=NUM_MINHASHES, dtype=np.uint32
        )
        | 1
    )

    @F.arrow_udf("binary")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = np.empty((len(texts), NUM_MINHASHES), np.uint8)
        for chunk in iter_text_chunks(texts):
            row_ids, shingles = Words.of(texts[chunk]).shingles(search.shingle_words)
            hashes, starts = (
                shingles.astype(np.uint32),
                counts_to_offsets(np.bincount(row_ids))[:-1],
            )
            min_hashes = [
                np.minimum.reduceat(multiplier_batch[:, None] * hashes, starts, axis=1)
                for multiplier_batch in np.split(multipliers, 8)
            ]
            signatures[chunk] = mix_hash64(
                np.concatenate(min_hashes).T.astype(np.uint64)
            ).astype(np.uint8)
        return pa.array(map(bytes, signatures), pa.binary())

    return compute_signatures(text)


def _to_signature_matrix(tokens: pa.Array) -> np.ndarray:
    return get_binary_buffers(tokens)[0].reshape(-1, NUM_MINHASHES)


def _extend_paths(
    paths: Column, tokens: Column, levels: int, branching_factor: float
) -> Column:
    """Extend each signature's paths by ``levels`` more levels of splitting."""

    @F.arrow_udf("array<long>")
    def extend_batch(start_paths: pa.Array, signatures: pa.Array) -> pa.Array:
        matrix = _to_signature_matrix(signatures)
        row_ids, _ = expand_counts(start_paths.value_lengths().to_numpy())
        path = start_paths.flatten().to_numpy().view(np.uint64)
        for _ in range(levels):
            parent, branch = expand_counts(
                (branching_factor + mix_hash64(path) / 2.0**64).astype(int)
            )
            row_ids = row_ids[parent]
            branch_hash = mix_hash64(path[parent] + branch.astype(np.uint64) + 1)
            path = mix_hash64(
                branch_hash + matrix[row_ids, branch_hash % NUM_MINHASHES]
            )
        offsets = counts_to_offsets(
            np.bincount(row_ids, minlength=len(start_paths))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, path.view(np.int64))

    return extend_batch(paths, tokens)


def _find_candidate_edges(signatures: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Return edges connecting candidate near duplicates. All runs are processed together."""
    root_paths = F.array(
        *(F.xxhash64(F.lit(search.seed), F.lit(run)) for run in range(search.runs))
    )
    active = signatures.withColumn("paths", root_paths)
    small_buckets = []
    for levels in search.levels:
        paths = _extend_paths(
            F.col("paths"), F.col("tokens"), levels, 1 / search.threshold
        )
        members = active.select("node", F.explode(paths).alias("path"))
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("root")
        )
        members = stage(members.join(stage(buckets.where("size > 1")), "path"))
        small_buckets.append(
            members.where(F.col("size") <= search.bucket_limit).select("node", "path")
        )
        oversized_buckets = members.where(F.col("size") > search.bucket_limit)
        active = oversized_buckets.groupBy("node").agg(
            F.collect_list("path").alias("paths")
        )
        active = active.join(signatures, "node")
    edges = _link_small_buckets(
        union_by_name(small_buckets).join(signatures, "node"), search.least_agreement
    )
    return edges.select("node", "root").union(oversized_buckets.select("node", "root"))


def _iter_group_pairs(group_ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs with equal values in sorted ``group_ids``, one batch per index offset."""
    indices = np.arange(len(group_ids))
    padded = np.append(group_ids, -1)
    for offset in count(1):
        indices = indices[padded[indices] == padded[indices + offset]]
        if not len(indices):
            return
        yield indices, indices + offset


def _link_small_buckets(members: DataFrame, min_matches: int) -> DataFrame:
    """Link the members of each small bucket that share at least ``min_matches`` tokens."""

    def compare_buckets(
        buckets: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        signatures = _to_signature_matrix(buckets["tokens"])
        nodes, node_index = np.unique(buckets["node"].to_numpy(), return_inverse=True)
        link_stats = Tally(nodes, copies=np.ones_like(nodes), core=nodes)
        for a, b in _iter_group_pairs(expand_counts(np.diff(bounds))[0]):
            is_candidate = (signatures[a] == signatures[b]).sum(
                axis=1, dtype=np.uint8
            ) >= min_matches
            link_stats.add(node_index[a[is_candidate]], node_index[b[is_candidate]])
        yield link_stats.rows()

    return map_groups(members, ["path"], compare_buckets, links.LINK_STATS_SCHEMA)


def _verify_candidates(
    components: DataFrame, nodes: DataFrame, rows: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    """Compute exact link statistics within each connected component of candidates."""
    roots = components.select(F.col("root").alias("node"), "root").distinct()
    join_key = _salted_join_key(F.col("first_id"), F.col("digest"))
    load = F.greatest(
        F.lit(1 / search.tile_rows), F.least(F.col("bytes") / _TILE_BYTES, F.lit(1))
    )
    node_attrs = nodes.select("node", "copies", load.alias("load"), join_key)
    texts = rows.select(
        _salted_join_key(F.col("id"), F.col("digest")), "text"
    ).dropDuplicates(["key"])
    members = components.union(roots).join(node_attrs, "node")
    members = stage(members.join(texts, "key").drop("key"))

    component_sizes = members.groupBy("root").agg(
        F.count("*").alias("size"), F.ceil(F.sum("load")).alias("blocks")
    )
    large_components = members.join(stage(component_sizes.where("blocks > 1")), "root")
    cores = links.find_core_members(
        large_components.withColumnRenamed("root", "core"),
        partial(_is_near_consensus, search),
    )
    members = members.join(cores.drop("copies"), "node", "left")

    def compare_tiles(
        tiles: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        yield pa.concat_batches(
            [_exact_links(tiles[start:end], search) for start, end in pairwise(bounds)]
        )

    tiles = links.replicate_to_tiles(links.dealt(members, ["root"], F.col("load")))
    link_stats = map_groups(
        tiles,
        ["root", *links.TILE_KEYS],
        compare_tiles,
        links.LINK_STATS_SCHEMA,
        ["block"],
    )
    return link_stats.union(links.compute_core_link_stats(cores))


def _build_shingle_sets(
    texts: pa.Array, search: ChosenPathConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle id, row id) pairs, sorted. Shingle ids are numbered from 0."""
    row_ids, hashes = Words.of(texts).shingles(search.shingle_words)
    encoded_pairs, _ = distinct(
        np.unique(hashes, return_inverse=True)[1] * len(texts) + row_ids
    )
    return np.divmod(encoded_pairs, len(texts))


def _is_near_consensus(
    search: ChosenPathConfig, members: pa.RecordBatch, sample: pa.RecordBatch
) -> np.ndarray:
    """Flag members within half the Jaccard distance threshold of the sample's majority shingles."""
    shingle_ids, row_ids = _build_shingle_sets(
        pa.concat_arrays([members["text"], sample["text"]]), search
    )
    in_consensus = 2 * np.bincount(shingle_ids, row_ids >= len(members)) > len(sample)
    intersection = np.bincount(row_ids, in_consensus[shingle_ids])
    distances = 1 - intersection / (
        np.bincount(row_ids) + in_consensus.sum() - intersection
    )
    return distances[: len(members)] < (1 - search.threshold) / 2 - 1e-9


def _exact_links(tile: pa.RecordBatch, search: ChosenPathConfig) -> pa.RecordBatch:
    left, right = get_tile_ranges(tile)
    shingle_ids, row_ids = _build_shingle_sets(tile["text"], search)
    shared_counts = _count_shared_shingles(shingle_ids, row_ids, left, right)
    set_sizes = np.bincount(row_ids)

    link_stats = Tally.of(tile)
    for start in left[::_CHUNK_SIZE]:
        intersection = shared_counts[start : start + _CHUNK_SIZE]
        union = (
            set_sizes[start : start + len(intersection), None]
            + set_sizes[right.start :]
            - intersection
        )
        a, b = np.nonzero(intersection / union >= search.threshold)
        a, b = a + start, b + right.start
        link_stats.add(a[a < b], b[a < b])
    return link_stats.rows()


def _count_shared_shingles(
    shingle_ids: np.ndarray, row_ids: np.ndarray, left: range, right: range
) -> np.ndarray:
    """Count the shingles each left row shares with each later right row; input must be sorted."""
    shared_counts = np.zeros((len(left), len(right)), np.int32)
    is_frequent = np.bincount(shingle_ids) > max(1, right.stop * _DENSITY_THRESHOLD)
    frequent_mask = is_frequent[shingle_ids]
    col_indices = (np.cumsum(is_frequent) - 1)[shingle_ids[frequent_mask]]
    row_indices = row_ids[frequent_mask]
    chunk_width = (1 << 22) // right.stop
    for first_col in range(0, is_frequent.sum(), chunk_width):
        begin, end = np.searchsorted(col_indices, [first_col, first_col + chunk_width])
        incidence = np.zeros(
            (right.stop, col_indices[end - 1] - first_col + 1), np.float32
        )
        incidence[row_indices[begin:end], col_indices[begin:end] - first_col] = 1
        shared_counts += (incidence[: left.stop] @ incidence[right.start :].T).astype(
            np.int32
        )

    row_indices = row_ids[~frequent_mask]
    for a, b in _iter_group_pairs(shingle_ids[~frequent_mask]):
        a = row_indices[a]
        b = row_indices[b] - right.start
        in_bounds = (a < left.stop) & (b >= 0)
        np.add.at(
            shared_counts.reshape(-1),
            a[in_bounds] * len(right) + b[in_bounds],
            np.int32(1),
        )
    return shared_counts
