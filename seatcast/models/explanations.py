"""Per-feature contributions to a prediction, computed along each row's decision paths.

A node's value is what its tree would output if the row stopped at that node. The change in value
from a node to its child is attributed to the node's split feature. The model's base score, the root
values and all contributions sum to the prediction.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatcast.features.matrix import Matrix
from seatcast.functions.arrow import to_matrix
from seatcast.functions.ragged import take_unchecked
from seatcast.models.trees import ROWS_AT_ONCE, BoostedModel, VectorizedTreeModel
from seatcast.runtime import spread

TOP_FEATURES = 5
EXPLANATION_SCHEMA = (
    "model string, row_id long, place int, feature string, contribution double, baseline double,"
    " rest double, prediction double"
)


class _Explainer:
    def __init__(self, name: str, model: BoostedModel, matrix: Matrix):
        self.name = name
        self.walk = VectorizedTreeModel(model, matrix)
        # A feature listed twice has two input slots but accumulates a single contribution.
        self.features = sorted(set(model.features))
        index_by_feature = {
            feature: index for index, feature in enumerate(self.features)
        }
        self.account = np.array(
            [*map(index_by_feature.get, model.features), 0], np.int32
        )
        self.account = self.account[self.walk.column // 2]
        self.baseline = model.base + self.walk.value[self.walk.roots].sum()

    def contributions(self, values: np.ndarray) -> np.ndarray:
        """Return total contributions, indexed by row and feature."""
        totals = np.zeros((len(values), len(self.features) + 1))
        row_offsets = np.arange(0, totals.size, totals.shape[1])[:, None]
        # An unpickled array has its own copy of the dtype, which makes ``add.at`` far slower.
        node_values = self.walk.value.view(totals.dtype)
        for path in self.walk.paths(values):
            path_values = [take_unchecked(node_values, nodes) for nodes in path]
            for nodes, parent_values, child_values in zip(
                path, path_values, path_values[1:]
            ):
                flat_indices = take_unchecked(self.account, nodes) + row_offsets
                np.add.at(
                    totals.reshape(-1),
                    flat_indices.ravel(),
                    (child_values - parent_values).ravel(),
                )
        return totals[:, :-1]

    def __call__(
        self, row_ids: pa.Array, values: np.ndarray, top_k: int
    ) -> pa.RecordBatch:
        totals = self.contributions(values)
        feature_order = np.argsort(-np.abs(totals), axis=1, kind="stable")
        sorted_totals = np.take_along_axis(totals, feature_order, axis=1)
        rows, ranks = np.nonzero(sorted_totals[:, :top_k])
        return pa.record_batch(
            {
                "model": pa.repeat(self.name, len(rows)),
                "row_id": row_ids.take(rows),
                "place": ranks.astype(np.int32) + 1,
                "feature": pa.array(self.features, pa.string()).take(
                    feature_order[rows, ranks]
                ),
                "contribution": sorted_totals[rows, ranks],
                "baseline": np.full(len(rows), self.baseline),
                "rest": sorted_totals[:, top_k:].sum(axis=1)[rows],
                "prediction": self.baseline + totals.sum(axis=1)[rows],
            }
        )


def explain_predictions(
    matrix: Matrix, models: Mapping[str, BoostedModel], top_k: int = TOP_FEATURES
) -> DataFrame:
    """Return the ``top_k`` contributing features for each model and matrix row, one per row.

    Features are ranked by absolute ``contribution`` and then by name, and those with zero
    contribution are omitted. ``rest`` is the total contribution of the remaining features.
    """
    explainers = [_Explainer(name, model, matrix) for name, model in models.items()]

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[i : i + ROWS_AT_ONCE] for i in range(0, len(batch), ROWS_AT_ONCE)
            ):
                values = to_matrix(chunk["feature_values"])
                yield from (
                    explainer(chunk["row_id"], values, top_k)
                    for explainer in explainers
                )

    features_df = spread(matrix.rows.select("row_id", "feature_values"), "row_id")
    return features_df.mapInArrow(explain_batches, EXPLANATION_SCHEMA)
