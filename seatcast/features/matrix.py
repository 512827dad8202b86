"""The feature matrix used as model input: an array of values per row plus the feature names."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from seatcast.columns import JOURNEY_KEYS, LABEL_COL, ROUTE_KEYS
from seatcast.functions.arrays import array_literal, select_elements
from seatcast.functions.keys import route_name
from seatcast.functions.numeric import correlation, is_finite, has_multiple_values
from seatcast.operators.journeys import with_split
from seatcast.operators.rankings import NON_FEATURE_COLUMNS
from seatcast.sources.dataset import Dataset
from seatcast.sources.tables import ParquetTable, array_write_options

# Added to the standard deviation to avoid division by zero for constant features.
EPSILON = 1e-8
STORED_COLUMNS = ["row_id", "doj", "route", LABEL_COL, *ROUTE_KEYS]


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding ids and the label."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [
        name for name in numeric_cols if name not in ("row_id", *NON_FEATURE_COLUMNS)
    ]


@dataclass(frozen=True)
class Matrix:
    """Rows of ``row_id``, journey keys, label and ``feature_values`` in the order of ``names``."""

    rows: DataFrame
    names: list[str]

    @classmethod
    def from_columns(
        cls, df: DataFrame, names: Sequence[str] | None = None
    ) -> "Matrix":
        """Build a matrix from a wide DataFrame, using all of its feature columns by default."""
        names = get_feature_columns(df) if names is None else list(names)
        values = F.array(*names).cast("array<double>").alias("feature_values")
        return cls(df.select("row_id", *JOURNEY_KEYS, LABEL_COL, values), names)

    @classmethod
    def load(cls, table: ParquetTable) -> "Matrix":
        """Load a matrix written by ``save``."""
        return cls(table.read(), table.note()["features"])

    @classmethod
    def of(cls, dataset: Dataset) -> "Matrix":
        """Load the matrix saved by feature selection, or build it from the dataset's wide table."""
        source = dataset.locate("stored_matrix")
        return (
            cls.load(source)
            if isinstance(source, ParquetTable)
            else cls.from_columns(dataset.matrix)
        )

    def save(self, table: ParquetTable) -> "Matrix":
        """Write the matrix and its feature names, and return a matrix backed by the saved table."""
        df = self.rows.withColumn("route", route_name()).select(
            *STORED_COLUMNS, "feature_values"
        )
        saved_df = table.replace(
            df, {"features": self.names}, array_write_options(len(self.names))
        )
        return Matrix(saved_df, self.names)

    def positions(self, names: Sequence[str]) -> list[int]:
        """Return the named features' indices in ``feature_values``; raise if any is unknown."""
        index_by_name = {name: index for index, name in enumerate(self.names)}
        missing = [name for name in names if name not in index_by_name]
        if missing:
            raise ValueError(f"The matrix lacks the features {missing}")
        return [index_by_name[name] for name in names]

    def only(self, names: Sequence[str]) -> "Matrix":
        """Select the named features, in the given order."""
        values = select_elements(F.col("feature_values"), self.positions(names))
        return Matrix(self.rows.withColumn("feature_values", values), list(names))

    def where(self, condition: Column) -> "Matrix":
        """Filter rows by a condition."""
        return replace(self, rows=self.rows.where(condition))

    def with_split(self) -> "Matrix":
        """Add the time-based ``split`` column."""
        return replace(self, rows=with_split(self.rows))

    def in_splits(self, *splits: str) -> "Matrix":
        """Filter to rows in the given splits."""
        return self.where(F.col("split").isin(*splits))

    def cells(self) -> DataFrame:
        """Explode to long format: one ``position`` and ``value`` per input row and feature."""
        return self.rows.select(
            "*", F.posexplode("feature_values").alias("position", "value")
        )

    def _feature(self) -> Column:
        return F.get(array_literal(self.names, "string"), "position").alias("feature")

    def _scales(self) -> DataFrame:
        """Compute the centre and scale per position; NaN if it contains a non-finite value."""
        value = F.col("value")
        centre = F.when(has_multiple_values(value), F.avg(value)).otherwise(
            F.min(value)
        )
        scale = F.stddev(value) + EPSILON
        return (
            self.cells()
            .groupBy("position")
            .agg(centre.alias("centre"), scale.alias("scale"))
        )

    def z_scores(self) -> DataFrame:
        """Return ``row_id, feature, z`` from the mean and sample std of all rows, labelled or not."""
        z = (F.col("value") - F.col("centre")) / F.col("scale")
        feature_scales = F.broadcast(self._scales())
        joined_df = self.cells().join(feature_scales, "position")
        return joined_df.select("row_id", self._feature(), z.alias("z"))

    def scaling(self) -> np.ndarray:
        """Return the ``z_scores`` centres and scales as a two-row array; NaN where undefined."""
        scaling = np.full((2, len(self.names)), np.nan)
        for position, centre, scale in self._scales().collect():
            scaling[:, position] = centre, scale
        return scaling

    def drift(self) -> DataFrame:
        """Compare each feature's count, mean and label correlation in training and validation.

        Only finite values are used. ``shift`` is the validation mean minus the training mean, in
        training standard deviations.
        """
        splits = ("train", "val")
        finite_value = F.when(is_finite(F.col("value")), F.col("value"))
        split_stats = (
            self.in_splits(*splits)
            .cells()
            .groupBy("position", "split")
            .agg(
                F.count(finite_value).alias("count"),
                F.avg(finite_value).alias("mean"),
                F.when(has_multiple_values(finite_value), F.stddev(finite_value)).alias(
                    "std"
                ),
                correlation(finite_value, F.col(LABEL_COL)).alias("corr"),
            )
        )

        def get_stat(split: str, stat: str) -> Column:
            return F.max(F.when(F.col("split") == split, F.col(stat)))

        shift = F.try_divide(
            get_stat("val", "mean") - get_stat("train", "mean"),
            get_stat("train", "std"),
        )
        positions = self.rows.sparkSession.range(len(self.names)).toDF("position")
        return (
            positions.join(split_stats, "position", "left")
            .groupBy(self._feature())
            .agg(
                *(
                    F.coalesce(get_stat(s, "count"), F.lit(0)).alias(f"{s}_count")
                    for s in splits
                ),
                *(get_stat(split, "mean").alias(f"{split}_mean") for split in splits),
                shift.alias("shift"),
                *(get_stat(split, "corr").alias(f"{split}_corr") for split in splits),
            )
        )
