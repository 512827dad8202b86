"""Training data for boosting, binned to one byte per value and partitioned across workers."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.columns import LABEL_COL, SEED
from seatcast.features.matrix import Matrix
from seatcast.models.binning import Bins, Scheme, by_piece
from seatcast.models.exchange import circle_sizes
from seatcast.models.growth import Seat
from seatcast.models.workers import Assignment, Block

# Spark config key and default for the memory limit on a worker's training rows.
WORKER_BYTES_SETTING = "spark.seatcast.boosting.workerBytes"
WORKER_BYTES = 4 << 30
# Target number of stored values, and of values sampled per tree, for each worker while task slots
# are available. With fewer sampled values, a worker would mostly wait on communication.
HELD_VALUES, OFFERED_VALUES = 1 << 27, 330_000
# Each worker group replicates the matrix, so multiple groups are used only if shards stay small.
MAX_VALUES_PER_COPY = 1 << 23
# Worker memory per row and model: the residual, the node id and temporary copies.
_STATE_BYTES = 64
# Approximate cost of routing a row down one tree level, measured in histogram cells sent.
_CELLS_PER_ROW = 2
_ROW_DTYPE = np.dtype([("label", "f8"), ("split", "u1")])
_LABEL_TILE_ID = -1


@dataclass(frozen=True)
class TrainingSet:
    """``rows`` with ``row_id``, ``split`` and the label, and their feature slices in ``pieces``.

    Each slice has ``row_id, split, first, values`` and holds consecutive features of one row,
    starting at index ``first`` of ``names``. Features not covered by any slice are missing. This
    allows training on a very wide matrix without ever materialising a full row.
    """

    rows: DataFrame
    pieces: DataFrame
    names: list[str]

    @classmethod
    def of(cls, matrix: Matrix) -> "TrainingSet":
        """Build a training set with one slice per row. ``split`` defaults to ``train``."""
        rows_df = matrix.rows
        if "split" not in rows_df.columns:
            rows_df = rows_df.withColumn("split", F.lit("train"))
        slices_df = rows_df.withColumns(
            {"first": F.lit(0), "values": F.col("feature_values")}
        )
        return cls(rows_df, slices_df, matrix.names)

    def hashed(self, splits: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Return the rows and slices in ``splits``, keyed by row id hash, with splits as indices."""
        row_hash = F.xxhash64(F.lit(SEED), "row_id").alias("row_hash")
        split_index = (F.array_position(F.lit(list(splits)), F.col("split")) - 1).alias(
            "split"
        )
        in_splits = F.col("split").isin(*splits)
        rows_df = self.rows.where(in_splits).select(
            row_hash, F.col(LABEL_COL).alias("label"), split_index
        )
        slices_df = self.pieces.where(in_splits & F.lit(bool(self.names)))
        return rows_df, slices_df.select(row_hash, "first", "values")


@dataclass(frozen=True)
class Layout:
    """A stage's worker groups (``teams``), each a grid of row ``blocks`` by column ``stripes``."""

    blocks: int
    stripes: int = 1
    teams: int = 1

    def __post_init__(self):
        if (
            min(self.blocks, self.stripes, self.teams) < 1
            or circle_sizes(self.team_size) is None
        ):
            raise ValueError(
                "A team's size must be a product of the numbers from 1 to 8"
            )

    @property
    def team_size(self) -> int:
        """The number of workers in each group."""
        return self.blocks * self.stripes

    def seat(self, worker_id: int) -> tuple[int, Seat]:
        """Return a worker's group index and its position in that group's grid."""
        group, rank = divmod(worker_id, self.team_size)
        return group, Seat(
            rank // self.stripes, self.blocks, rank % self.stripes, self.stripes
        )

    @classmethod
    def chosen(
        cls,
        num_slots: int,
        num_rows: int,
        num_features: int,
        models: Sequence[Assignment],
    ) -> "Layout":
        """Choose a layout for the available task slots. It affects training time, not the trees.

        Group size grows with the work per tree and the matrix size until all slots are used. A
        small matrix is replicated to several groups, which divide the models between them. More
        stripes mean smaller histograms to aggregate but more rows per worker, so wide matrices are
        partitioned into column stripes and tall ones into row blocks.
        """
        features_per_tree = np.mean(
            [model.settings.feature_fraction * len(model.columns) for model in models]
        )
        target_size = max(
            2,
            math.ceil(
                num_rows
                * max(num_features / HELD_VALUES, features_per_tree / OFFERED_VALUES)
            ),
        )
        num_groups = max(
            1,
            min(
                len(models),
                num_slots
                // max(2, math.ceil(num_rows * num_features / MAX_VALUES_PER_COPY)),
            ),
        )
        candidate_sizes = range(min(num_slots // num_groups, target_size), 0, -1)
        group_size = next(
            size for size in candidate_sizes if circle_sizes(size) is not None
        )
        cells_per_level = np.mean(
            [_estimate_cells_per_level(model) for model in models]
        )

        def estimate_cost(stripes: int) -> float:
            return (
                cells_per_level * (1 / stripes - 1 / group_size)
                + _CELLS_PER_ROW * num_rows * stripes / group_size
            )

        stripes = min(
            (count for count in range(1, group_size + 1) if group_size % count == 0),
            key=estimate_cost,
        )
        return cls(group_size // stripes, stripes, num_groups)

    def require_room(
        self,
        spark: SparkSession,
        num_rows: int,
        num_features: int,
        models: Sequence[Assignment],
    ) -> None:
        """Raise ``MemoryError`` before training if a worker's shard would exceed its limit."""
        num_schemes = len({Scheme.of(model.settings) for model in models})
        bytes_per_row = (
            num_schemes * num_features / self.stripes
            + _STATE_BYTES * len(models) / self.teams
        )
        required_bytes = int(bytes_per_row * num_rows / self.blocks)
        if required_bytes > int(
            spark.conf.get(WORKER_BYTES_SETTING, str(WORKER_BYTES))
        ):
            raise MemoryError(
                f"Each of {self.team_size} boosting workers would hold {required_bytes} bytes;"
                f" add executors or raise {WORKER_BYTES_SETTING}"
            )


def _estimate_cells_per_level(model: Assignment) -> float:
    settings = model.settings
    nodes_per_level = (
        min(2 ** (settings.depth - 1), settings.max_leaves or math.inf) / settings.depth
    )
    return (
        nodes_per_level
        * settings.feature_fraction
        * len(model.columns)
        * settings.thresholds
    )


def count_task_slots(spark: SparkSession) -> int:
    """Return the maximum number of concurrent tasks, which a barrier stage must not exceed."""
    context = spark.sparkContext._jsc.sc()
    profile = context.resourceProfileManager().defaultResourceProfile()
    return max(1, context.maxNumConcurrentTasks(profile))


def dealt(
    rows_df: DataFrame, slices_df: DataFrame, bins: Bins, layout: Layout
) -> DataFrame:
    """Encode hashed rows and slices as binary tiles, one partition per worker, labels first."""

    def build_tiles(
        first_feature: int, hashes: np.ndarray, stripe_arrays: list[np.ndarray]
    ) -> pa.RecordBatch:
        row_blocks = hashes % layout.blocks
        order = row_blocks.argsort()
        blocks, starts = np.unique(row_blocks[order], return_index=True)
        tiles = [
            (
                rank,
                first_feature,
                hashes[row_indices].tobytes(),
                stripe_array[..., row_indices].tobytes(),
            )
            for block, row_indices in zip(blocks.tolist(), np.split(order, starts[1:]))
            for rank, stripe_array in enumerate(
                stripe_arrays, start=block * layout.stripes
            )
        ]
        return pa.record_batch(
            list(zip(*tiles)), ["place", "first", "hashes", "content"]
        )

    def build_label_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content = np.rec.fromarrays([batch["label"], batch["split"]], _ROW_DTYPE)
            yield build_tiles(
                _LABEL_TILE_ID, batch["row_hash"].to_numpy(), [content] * layout.stripes
            )

    def build_feature_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_feature, hashes, values in by_piece(batches):
            codes, stride = bins.encode(values, first_feature), layout.stripes
            yield build_tiles(
                first_feature,
                hashes,
                [
                    codes[:, (i - first_feature) % stride :: stride]
                    for i in range(stride)
                ],
            )

    schema = "place long, first long, hashes binary, content binary"
    tiles_df = rows_df.mapInArrow(build_label_tiles, schema).union(
        slices_df.mapInArrow(build_feature_tiles, schema)
    )
    replicated_df = tiles_df.withColumn(
        "team", F.explode(F.sequence(F.lit(0), F.lit(layout.teams - 1)))
    )
    worker_id = (F.col("team") * layout.team_size + F.col("place")).cast("int")
    partitioned_df = replicated_df.repartitionById(
        layout.teams * layout.team_size, worker_id
    )
    return partitioned_df.sortWithinPartitions("first").select(
        "first", "hashes", "content"
    )


def assemble_block(
    batches: Iterator[pa.RecordBatch],
    position: Seat,
    schemes: Sequence[Scheme],
    missing_bins: np.ndarray,
) -> Block:
    """Assemble a worker's tiles into a block. ``missing_bins`` holds an all-missing row's bins."""
    tiles = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
    hashes, labels = [], []
    for first_feature, *content in tiles:
        if first_feature != _LABEL_TILE_ID:
            tiles = chain([(first_feature, *content)], tiles)
            break
        hashes.append(content[0])
        labels.append(content[1])
    hashes = np.frombuffer(b"".join(hashes), np.int64)
    rows = np.frombuffer(b"".join(labels), _ROW_DTYPE)[hashes.argsort()]
    hashes = np.sort(hashes)
    if (hashes[1:] == hashes[:-1]).any():
        raise ValueError("Two rows to fit on have the same row_id")
    # Sort by split so that each model's training rows form one contiguous range.
    split_order = rows["split"].argsort(kind="stable")
    rows = rows[split_order]
    inverse_order = split_order.argsort()

    # Pad with one column so that a worker with an empty stripe can index its rows like any other.
    default_bins = np.pad(
        missing_bins[:, position.stripe :: position.stripes], [(0, 0), (0, 1), (0, 0)]
    )
    codes = default_bins.repeat(len(rows), axis=2)
    for first_feature, tile_hashes, content in tiles:
        row_indices = inverse_order[
            hashes.searchsorted(np.frombuffer(tile_hashes, np.int64))
        ]
        tile = np.frombuffer(content, np.uint8).reshape(
            len(schemes), -1, len(row_indices)
        )
        start = math.ceil((first_feature - position.stripe) / position.stripes)
        codes[:, start : start + tile.shape[1], row_indices] = tile
    codes_by_scheme = dict(zip(schemes, codes))
    return Block(
        hashes[split_order], rows["label"].copy(), rows["split"].copy(), codes_by_scheme
    )
