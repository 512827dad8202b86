"""A fitted gradient-boosted tree model, represented as a node table for storage, auditing and scoring."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.features.matrix import Matrix
from seatcast.functions.arrow import to_matrix
from seatcast.functions.numeric import INFINITY_REPLACEMENT
from seatcast.functions.ragged import take_unchecked
from seatcast.runtime import (
    map_concurrently,
    materialise,
    create_small_df,
    union_by_name,
)
from seatcast.sources import schemas
from seatcast.sources.tables import Outputs

# Models are serialised to every scoring task, so cap the number of nodes loaded at once.
MAX_NODES = 5_000_000
# Batch sizes for tree traversal, small enough to keep the nodes in the CPU cache.
ROWS_AT_ONCE, _TREES_AT_ONCE = 256, 64


@dataclass(frozen=True)
class BoostedModel:
    """An additive tree ensemble with a ``base`` prediction and named input ``features``.

    ``nodes`` is sorted by ``tree`` and ``node``. The root is node 1, and a split ``n`` sends a row
    to ``2n`` if the feature at its ``slot`` is at most its ``threshold``, or is null or NaN and
    ``missing_left`` is set; otherwise to ``2n + 1``. A node without a slot or threshold is a leaf
    and adds its ``value``. A freshly fitted model also has each node's ``row_count`` and ``gain``.

    With ``clean_inputs``, null and NaN are first replaced with 0, and infinities with +/- one million.
    """

    features: list[str]
    base: float
    nodes: pa.Table
    clean_inputs: bool = False

    def prediction(self, matrix: Matrix) -> Column:
        """Return the unrounded prediction column for a batch or streaming feature matrix."""
        return predictions([self], matrix)[0]

    def gains(self) -> dict[str, float]:
        """Return the total split gain for each feature."""
        splits = self.nodes.select(["slot", "gain"]).drop_null()
        total_gains = np.bincount(splits["slot"], splits["gain"], len(self.features))
        return dict(zip(self.features, map(float, total_gains)))

    def first_trees(self, num_trees: int) -> "BoostedModel":
        """Return the model truncated to its first ``num_trees`` trees."""
        nodes = self.nodes.filter(pc.field("tree") <= num_trees)
        return BoostedModel(self.features, self.base, nodes, self.clean_inputs)

    def while_splitting(self) -> "BoostedModel":
        """Return the model truncated before the first tree that has no splits."""
        leaf_roots = self.nodes.filter(
            (pc.field("node") == 1) & pc.field("slot").is_null()
        )
        return (
            self.first_trees(leaf_roots["tree"][0].as_py() - 1)
            if len(leaf_roots)
            else self
        )

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes as a DataFrame, using Arrow batches to keep them out of the query plan."""
        batches = self.nodes.to_batches(1 << 16)
        schema = spark.createDataFrame(self.nodes.schema.empty_table()).schema
        return spark.range(1, numPartitions=1).mapInArrow(
            lambda _: iter(batches), schema
        )

    @classmethod
    def load(
        cls, models_df: DataFrame, trees_df: DataFrame, name: str
    ) -> "BoostedModel":
        """Load a model from ``stored_models`` and ``stored_trees``, deduplicating its nodes."""
        matches_name = F.col("model") == name
        if (model_row := models_df.where(matches_name).first()) is None:
            raise ValueError(f"No model is stored as {name}")
        nodes = (
            trees_df.where(matches_name)
            .drop("model")
            .distinct()
            .limit(MAX_NODES + 1)
            .toArrow()
        )
        if len(nodes) > MAX_NODES:
            raise ValueError(f"The model {name} has more than {MAX_NODES} nodes")
        sorted_nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        return cls(
            model_row.features, model_row.base, sorted_nodes, model_row.clean_inputs
        )


def save_models(
    outputs: Outputs, models: Mapping[str, BoostedModel], metadata=None
) -> None:
    """Write named models to the ``stored_trees`` and ``stored_models`` tables."""
    node_dfs, model_rows = [], []
    for name, model in models.items():
        node_dfs.append(
            model.node_table(outputs.spark).withColumn("model", F.lit(name))
        )
        model_rows.append((name, model.base, model.clean_inputs, model.features))
    outputs.table("stored_trees").replace(
        union_by_name(node_dfs).select(*schemas.STORED_TREES)
    )
    models_df = create_small_df(
        outputs.spark, model_rows, schemas.to_ddl(schemas.STORED_MODELS)
    )
    # Pin the trees version in the metadata, so a failure between writes cannot mix versions.
    trees_path = (
        outputs.table("stored_trees").current().removeprefix(f"{outputs.folder}/")
    )
    outputs.table("stored_models").replace(
        models_df, {"trees": trees_path, **(metadata or {})}
    )


def load_models(outputs: Outputs) -> dict[str, BoostedModel]:
    """Load the models written by ``save_models``."""
    table = outputs.table("stored_models")
    models_df = table.read()
    trees_df = outputs.spark.read.parquet(outputs.path(table.note()["trees"]))
    names = sorted(name for (name,) in models_df.select("model").collect())
    return {name: BoostedModel.load(models_df, trees_df, name) for name in names}


def apply_stored_models(
    models_df: DataFrame,
    trees_df: DataFrame,
    names: Sequence[str],
    apply_fn: Callable[[dict[str, BoostedModel]], DataFrame],
) -> DataFrame:
    """Load stored models in batches, call ``apply_fn`` on each batch and union the results.

    A batch has at most ``MAX_NODES`` nodes, and its result is materialised before the next is loaded.
    """
    node_counts = dict(trees_df.groupBy("model").count().collect())
    result_dfs = []
    batch = []

    def apply_batch() -> DataFrame:
        models = map_concurrently(
            models_df.sparkSession,
            partial(BoostedModel.load, models_df, trees_df),
            batch,
        )
        return apply_fn(dict(zip(batch, models)))

    for name in names:
        if (
            batch
            and sum(node_counts.get(model_name, 0) for model_name in (*batch, name))
            > MAX_NODES
        ):
            result_dfs.append(materialise(apply_batch()))
            batch.clear()
        batch.append(name)
    return union_by_name([*result_dfs, apply_batch()])


class VectorizedTreeModel:
    """A model flattened into arrays for vectorised traversal across rows and trees."""

    def __init__(self, model: BoostedModel, matrix: Matrix):
        self.base = model.base
        self.clean_inputs = model.clean_inputs
        self.positions = np.array(matrix.positions(model.features), int)
        nodes = model.nodes
        node_ids, slots, thresholds = (
            nodes[name].to_numpy() for name in ("node", "slot", "threshold")
        )
        is_split = ~(np.isnan(slots) | np.isnan(thresholds))
        self.depth = int(node_ids.max(initial=1)).bit_length() - 1
        self.roots = np.flatnonzero(node_ids == 1)
        # A leaf is its own right child and has a NaN threshold, so traversal stays on it.
        node_keys = np.cumsum(node_ids == 1) * (2 << self.depth) + node_ids
        self.right = np.where(
            is_split,
            np.searchsorted(node_keys, node_keys + node_ids + 1),
            np.arange(len(node_ids)),
        )
        left_keys = take_unchecked(node_keys, self.right - 1)
        right_keys = take_unchecked(node_keys, self.right)
        has_children = (left_keys == node_keys + node_ids) & (
            right_keys == left_keys + 1
        )
        if (
            is_split & ~(has_children & (slots >= 0) & (slots < len(self.positions)))
        ).any():
            raise ValueError("A split of the model lacks its children or its feature")
        self.threshold = np.where(is_split, thresholds, np.nan)
        column_indices = 2 * slots + nodes["missing_left"].to_numpy()
        self.column = np.where(is_split, column_indices, 0).astype(np.intp)
        self.value = nodes["value"].to_numpy().astype(np.float64, copy=False)

    def paths(self, values: np.ndarray) -> Iterator[list[np.ndarray]]:
        """Yield the decision paths for each batch of trees, as node indices by level, row and tree."""
        values = values[:, self.positions]
        if self.clean_inputs:
            values = np.nan_to_num(
                values, posinf=INFINITY_REPLACEMENT, neginf=-INFINITY_REPLACEMENT
            )
        # Store each feature twice: with missing values as NaN (go right) and as -inf (go left).
        interleaved = np.stack(
            [values, np.where(np.isnan(values), -np.inf, values)], axis=2
        ).ravel()
        row_offsets = np.arange(len(values))[:, None] * 2 * values.shape[1]
        for start in range(0, len(self.roots), _TREES_AT_ONCE):
            path = [
                np.tile(self.roots[start : start + _TREES_AT_ONCE], (len(values), 1))
            ]
            for _ in range(self.depth):
                node_idx = path[-1]
                feature_values = take_unchecked(
                    interleaved, take_unchecked(self.column, node_idx) + row_offsets
                )
                path.append(
                    take_unchecked(self.right, node_idx)
                    - (feature_values <= take_unchecked(self.threshold, node_idx))
                )
            yield path

    def __call__(self, values: np.ndarray) -> np.ndarray:
        leaf_sums = (
            take_unchecked(self.value, path[-1]).sum(axis=1)
            for path in self.paths(values)
        )
        return sum(leaf_sums, np.full(len(values), self.base))


def predictions(models: Sequence[BoostedModel], matrix: Matrix) -> Column:
    """Return an array column of each model's unrounded prediction, computed in a single pass."""
    scorers = [VectorizedTreeModel(model, matrix) for model in models]

    @F.arrow_udf("array<double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            result = np.empty((len(batch), len(scorers)))
            for start in range(0, len(batch), ROWS_AT_ONCE):
                values = to_matrix(batch[start : start + ROWS_AT_ONCE])
                for index, scorer in enumerate(scorers):
                    result[start : start + ROWS_AT_ONCE, index] = scorer(values)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(scorers)
            yield pa.ListArray.from_arrays(offsets, result.ravel())

    return predict("feature_values")
