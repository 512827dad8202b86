"""Cluster near-duplicates from their links without materializing all linked pairs.

Rows with identical content are first deduplicated into one *node*. Tasks compare bounded tiles of
nodes and emit one row per node, with its link count in that tile and one node it is connected to.

In a dense group of near-duplicates, the nodes within half the distance threshold of the center form
a *core*. By the triangle inequality they are all linked, so their links are counted without
pairwise comparison.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.frames import map_groups, stage

TILE_KEYS = ["low_block", "high_block"]
LINK_STATS_SCHEMA = "node long, n_links long, root long"
EDGES_PER_TASK = 1_000_000
_CENTER_SAMPLE_SIZE = 12


def build_distinct_nodes(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by ``digest`` into staged rows with ``node``, ``copies`` and ``first_id``."""
    deduped_df = df.groupBy("digest").agg(
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        *(F.first(name).alias(name) for name in extra_cols),
    )
    return stage(deduped_df.withColumn("node", F.monotonically_increasing_id()))


def find_core_members(candidates_df: DataFrame, is_near_center: Callable) -> DataFrame:
    """Return ``node, core, copies`` for the candidates that are close to their group's center.

    Each input row has ``node``, ``copies`` and its content, plus its group's id (``core``), ``size``
    and number of ``blocks`` to split into. The same small sample is replicated to every block so
    that all use the same center. ``is_near_center(members, sample)`` returns a mask of the members
    close to it.
    """
    blocked_df = candidates_df.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks"))
    )
    sample_df = candidates_df.where(
        F.pmod(F.xxhash64("node", "core"), F.col("size")) < _CENTER_SAMPLE_SIZE
    )
    replicated_df = sample_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    union_df = blocked_df.withColumn("drawn", F.lit(False)).union(
        replicated_df.withColumn("drawn", F.lit(True))
    )

    def filter_members(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        for block in (batch[start:end] for start, end in pairwise(offsets)):
            is_sample = block["drawn"].to_numpy(zero_copy_only=False)
            if is_sample.any() and len(members := block.filter(~is_sample)):
                in_core = is_near_center(members, block.filter(is_sample))
                yield members.select(["node", "core", "copies"]).filter(in_core)

    return stage(
        map_groups(
            union_df,
            ["core", "block"],
            filter_members,
            "node long, core long, copies long",
        )
    )


def compute_core_link_stats(members_df: DataFrame) -> DataFrame:
    """Count the links within each core from ``find_core_members``, in ``LINK_STATS_SCHEMA``."""
    totals_df = members_df.groupBy("core").agg(
        F.sum("copies").alias("all"), F.min("node").alias("root")
    )
    n_links = (F.col("all") - F.col("copies")).alias("n_links")
    return members_df.join(stage(totals_df), "core").select("node", n_links, "root")


def dealt(members_df: DataFrame, group_cols: list[str], load: Column) -> DataFrame:
    """Hash-partition each group's nodes into blocks; ``load`` is the block fraction a node fills.

    Each node must be compared with the first ``rivals`` blocks. The last blocks are reserved for
    the group's largest ``core`` and need not be compared with each other. Nodes that need no
    comparisons are dropped.
    """
    core_loads_df = members_df.groupBy(*group_cols, "core").agg(
        F.sum(load).alias("load"), F.count("*").alias("n")
    )
    main_core = F.max(F.when(F.col("core").isNotNull(), F.struct("load", "core")))
    layout_df = core_loads_df.groupBy(*group_cols).agg(
        main_core["core"].alias("main"),
        F.ceil(F.zeroifnull(main_core["load"])).alias("inner"),
        F.ceil(F.sum("load") - F.zeroifnull(main_core["load"])).alias("outer"),
        F.sum("n").alias("n"),
    )
    in_main_core = F.col("core") == F.col("main")
    node_hash = F.xxhash64("node")
    n_inner, n_outer = F.col("inner"), F.col("outer")
    block = F.when(in_main_core, n_outer + F.pmod(node_hash, n_inner)).otherwise(
        F.pmod(node_hash, n_outer)
    )
    n_to_compare = F.when(in_main_core, n_outer).otherwise(n_outer + n_inner)
    joined_df = members_df.join(stage(layout_df.where("n > 1")), group_cols)
    assigned_df = joined_df.select(
        *members_df.columns, block.alias("block"), n_to_compare.alias("rivals")
    )
    return assigned_df.where("rivals > 0")


def replicate_to_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate the output of ``dealt`` so each candidate pair is compared in exactly one tile."""
    exploded_df = members_df.withColumn(
        "rivals", F.explode(F.sequence(F.lit(0), F.col("rivals") - 1))
    )
    key_values = F.least("block", "rivals"), F.greatest("block", "rivals")
    return exploded_df.withColumns(dict(zip(TILE_KEYS, key_values))).drop("rivals")


def get_tile_ranges(tile: pa.RecordBatch) -> tuple[range, range]:
    """Return the two row ranges to compare in a tile that is sorted by block.

    In a diagonal tile, both ranges cover all rows.
    """
    low, high = (tile[name][0].as_py() for name in TILE_KEYS)
    blocks = tile["block"].to_numpy()
    return range(np.sum(blocks == low)), range(np.sum(blocks < high), len(tile))


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union each ``src[i]`` with ``dst[i]`` and return each element's component minimum."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


class Tally:
    """Accumulates a link count and a union-find root for each row of one batch."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray, core: np.ndarray):
        self.nodes = nodes
        self.copies = copies
        self.core = core
        self.links = np.zeros(len(nodes), np.int64)
        self.roots = np.arange(len(nodes))

    @classmethod
    def of(cls, tile: pa.RecordBatch) -> "Tally":
        """Create an empty accumulator for a tile. Rows without a core get a unique core id."""
        nodes = tile["node"].to_numpy()
        core = tile["core"].fill_null(-1).to_numpy()
        return cls(nodes, tile["copies"].to_numpy(), np.where(core < 0, ~nodes, core))

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Link each row ``src[i]`` to ``dst[i]``, skipping pairs already counted within a core."""
        is_cross_core = self.core[src] != self.core[dst]
        src, dst = src[is_cross_core], dst[is_cross_core]
        np.add.at(self.links, src, self.copies[dst])
        np.add.at(self.links, dst, self.copies[src])
        self.roots = _union_components(self.roots, src, dst)

    def rows(self) -> pa.RecordBatch:
        """Return the rows with at least one link, in ``LINK_STATS_SCHEMA``."""
        columns = {
            "node": self.nodes,
            "n_links": self.links,
            "root": self.nodes[self.roots],
        }
        return pa.record_batch(columns).filter(self.links > 0)


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node of the ``(node, root)`` edges to the smallest node in its component.

    The smallest node itself is omitted. Each task first reduces its own edges to stars, about
    ``edges_per_task`` at a time. Components that span tasks are then merged by large-star and
    small-star steps (Kiveris et al., 2014).
    """

    def reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _reduce_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _reduce_to_stars(pa.concat_batches(buffer))

    while True:
        edges_df = stage(
            edges_df.select("node", "root").where("node != root").distinct()
        )
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        edges_df = stage(
            edges_df.coalesce(num_partitions).mapInArrow(
                reduce_edges, "node long, root long"
            )
        )
        if _is_star_forest(edges_df):
            return edges_df
        edges_df = _small_star(stage(_large_star(edges_df)))


def _reduce_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = nodes[_union_components(np.arange(len(nodes)), *np.split(endpoints, 2))]
    return pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("node", "root")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees_df.where("end = 0 AND edges > 1").count() == 0


def _compute_min_roots(edges_df: DataFrame) -> DataFrame:
    return stage(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum root of its current root."""
    joined_df = edges_df.join(
        _compute_min_roots(edges_df).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_compute_min_roots(edges_df), "node")
    return joined_df.select(new_node.alias("node"), F.col("lowest").alias("root"))


def build_duplicate_clusters(
    nodes_df: DataFrame, link_stats_df: DataFrame
) -> DataFrame:
    """Aggregate the link stats of all tiles into one cluster assignment per ``digest``.

    ``n_links`` is the number of other rows linked to each row with that digest, including exact
    duplicates. ``class_id`` is the smallest id in the cluster and ``class_size`` is its row count.
    ``leads`` marks one representative digest per cluster, which has a row with that id.
    """
    link_stats_df = stage(link_stats_df)
    link_counts_df = link_stats_df.groupBy("node").agg(
        F.sum("n_links").alias("n_links")
    )
    clustered_df = stage(
        nodes_df.join(connected_components(link_stats_df), "node", "left")
        .join(link_counts_df, "node", "left")
        .select(
            "digest",
            "first_id",
            "copies",
            F.coalesce("root", "node").alias("root"),
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    sort_key = F.struct(F.isnull("first_id"), "first_id", "digest")
    clusters_df = clustered_df.groupBy("root").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("digest", sort_key).alias("leader"),
    )
    is_representative = (F.col("digest") == F.col("leader")).alias("leads")
    joined_df = clustered_df.join(stage(clusters_df), "root")
    return joined_df.select(
        "digest", "class_id", "class_size", "n_links", is_representative
    )
