"""Partition rows into equal-sized shards, clustered by metadata, using a DataFrame-based k-d tree.

All nodes on one level are split at once. Each is split at the exact weighted median of the
dimension with the largest spread relative to the whole table. A node is identified by the range of
shard numbers it covers, so any shard count is supported: a node of five shards is split in a 2:3
ratio.
"""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType

from seatcast.llm.frames import (
    stage_with_row_ids,
    join_results_by_row_id,
    with_running_total,
    stage,
)

log = logging.getLogger(__name__)

TARGET_SHARD_BYTES = 1 << 30
# Groups above this fraction of a shard are assigned first, so the other rows can balance the split.
_OVERSIZED_FRACTION = 0.25
# Per-node statistics (one row per node) are broadcast up to this many shards.
_MAX_BROADCAST_SHARDS = 1_000_000


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Sequence[str],
    target_bytes: int = TARGET_SHARD_BYTES,
    shards: int | None = None,
    group: Column | None = None,
    id_col: str = "doc_id",
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's gapless zero-based position in its shard.

    The tree is split until each leaf holds about ``target_bytes`` of ``size``, or into ``shards``
    leaves if given. Spread is the range for numeric and temporal ``dimensions`` and the distinct
    count for all others. Slots are ordered by id.

    Rows with the same ``group`` value all use the group's minimum metadata and share a shard. A
    group is split only if it is larger than a shard, which logs a warning. Shard sizes stay
    balanced because large groups are assigned first and the split of the other rows compensates.

    Null sizes count as 0, and null metadata sorts first. Ties are broken by a hash of group and
    id, so even identical rows are distributed evenly and get unique slots. Some shards stay empty
    if there are fewer rows than shards, or if rows are larger than a shard.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError("Sharding needs a dimension and a positive target")
    axes = [
        _encode_dimension(df, name).alias(f"axis_{i}")
        for i, name in enumerate(dimensions)
    ]
    staged_df = stage_with_row_ids(
        df,
        id=F.col(id_col),
        group=F.xxhash64(id_col if group is None else group),
        weight=F.greatest(size.cast("long"), F.lit(0)),
        point=F.struct(*axes),
    )
    total_bytes = staged_df.agg(F.sum("weight")).first()[0] or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    points_df = _build_weighted_points(staged_df.drop("row"), total_bytes / shards)
    points_df = stage(
        points_df.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})
    )
    scales = points_df.agg(*_build_spread_aggs(points_df)).first()
    for _ in range((shards - 1).bit_length()):
        points_df = stage(
            _split_nodes(points_df, scales, shards <= _MAX_BROADCAST_SHARDS)
        )

    sort_cols = ["id", "tie", "row_id"]
    slots_df = with_running_total(
        points_df.select("shard", *sort_cols), "shard", sort_cols, F.lit(1)
    )
    return join_results_by_row_id(
        staged_df,
        slots_df.select("row_id", "shard", (F.col("through") - 1).alias("slot")),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot.

    A large shard is written by several tasks, to files whose names sort in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _encode_dimension(df: DataFrame, name: str) -> Column:
    """Encode a dimension as a struct with either a numeric ``number`` or a categorical ``label``."""
    data_type = df.select(name).schema[0].dataType
    value = F.col(name)
    if isinstance(data_type, DateType | TimestampType):
        number = value.cast("timestamp")
        label = F.lit(None)
    elif isinstance(data_type, NumericType):
        number, label = value, F.lit(None)
    else:
        number, label = F.lit(None), value
    return F.struct(
        number.cast("double").alias("number"), label.cast("string").alias("label")
    )


def _get_dimension_columns(points_df: DataFrame) -> list[Column]:
    return [F.col("point")[name] for name in points_df.schema["point"].dataType.names]


def _build_spread_aggs(points_df: DataFrame) -> list[Column]:
    """Return one aggregate expression per dimension that measures its spread."""

    def build_spread_agg(axis: Column) -> Column:
        half_value = F.when(F.abs(axis["number"]) < math.inf, axis["number"] / 2)
        label_spread = F.greatest(
            F.approx_count_distinct(axis["label"], 0.1) - 1, F.lit(0)
        )
        return F.coalesce(F.max(half_value) - F.min(half_value), label_spread)

    return [build_spread_agg(axis) for axis in _get_dimension_columns(points_df)]


def _build_weighted_points(df: DataFrame, shard_bytes: float) -> DataFrame:
    """Assign each row its group's point. ``unit_weight`` is the total weight of its ``unit``."""
    group_aggs = F.sum("weight").alias("group_weight"), F.min("point").alias("point")
    groups_df = stage(df.groupBy("group").agg(*group_aggs))
    rows_df = df.withColumn("tie", F.xxhash64("id", "group", "weight", "point")).drop(
        "point"
    )
    is_splittable = F.col("group_weight") > shard_bytes
    if num_splittable := groups_df.where(is_splittable).count():
        log.warning(
            "%d groups are larger than a shard and may be divided", num_splittable
        )
    split_keys = [
        F.when(is_splittable, F.col(name)).alias(name) for name in ("tie", "row_id")
    ]
    return rows_df.join(groups_df, "group").select(
        "row_id",
        "id",
        "tie",
        "weight",
        "point",
        F.struct("group", *split_keys).alias("unit"),
        F.when(is_splittable, F.col("weight"))
        .otherwise(F.col("group_weight"))
        .alias("unit_weight"),
        (
            ~is_splittable & (F.col("group_weight") > _OVERSIZED_FRACTION * shard_bytes)
        ).alias("is_bulky"),
    )


def _split_nodes(
    points_df: DataFrame, scales: Sequence[float], use_broadcast: bool
) -> DataFrame:
    """Split every node in two. A node is defined by its first ``shard`` and number of ``leaves``."""
    spreads = F.array(
        *(
            spread / (scale or 1)
            for spread, scale in zip(_build_spread_aggs(points_df), scales)
        )
    )
    nodes_df = stage(
        points_df.groupBy("shard").agg(
            F.array_position(spreads, F.array_max(spreads)).cast("int").alias("widest"),
            F.sum("weight").alias("node_weight"),
            F.sum(F.when(F.col("is_bulky"), F.col("weight"))).alias("bulky_weight"),
        )
    )
    sort_key = F.element_at(
        F.array(*_get_dimension_columns(points_df)), F.col("widest")
    )
    keyed_df = points_df.join(
        F.broadcast(nodes_df) if use_broadcast else nodes_df, "shard"
    )
    partition_key = 2 * F.col("shard") + F.col("is_bulky").cast("int")
    keyed_df = keyed_df.withColumns({"along": sort_key, "queue": partition_key})
    cumulative_df = with_running_total(
        keyed_df, "queue", ["along", "unit"], F.col("weight")
    )

    leaves = F.col("leaves")
    midpoint = F.col("through") - F.col("unit_weight") / 2
    left_leaves = F.shiftright(leaves, 1)
    is_bulky_left = F.col("is_bulky") & (
        midpoint < F.col("bulky_weight") * (left_leaves / leaves)
    )
    bulky_left_df = (
        cumulative_df.where(is_bulky_left)
        .groupBy("shard")
        .agg(F.sum("weight").alias("placed"))
    )
    cumulative_df = cumulative_df.join(
        F.broadcast(bulky_left_df) if use_broadcast else bulky_left_df, "shard", "left"
    )
    remaining_capacity = F.col("node_weight") * (left_leaves / leaves) - F.zeroifnull(
        "placed"
    )
    is_left = is_bulky_left | (~F.col("is_bulky") & (midpoint < remaining_capacity))
    child_cols = {
        "shard": F.col("shard") + F.when(is_left, 0).otherwise(left_leaves),
        "leaves": F.when(is_left, left_leaves).otherwise(leaves - left_leaves),
    }
    return cumulative_df.withColumns(child_cols).select(*points_df.columns)
