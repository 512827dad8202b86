"""Window expressions for small partitions, bounded by the date range: one journey or one route."""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def last_non_null(value: Column, window: WindowSpec, back: int = 0) -> Column:
    """Return the last non-null value at least ``back`` rows before the current row."""
    frame = window.rowsBetween(Window.unboundedPreceding, -back)
    return F.last(value, ignorenulls=True).over(frame)


def cumulative_agg(aggregate: Column, window: WindowSpec) -> Column:
    """Apply an aggregate from the start of the partition through the current row."""
    return aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def rolling_mean(value: Column, window: WindowSpec, size: int) -> Column:
    """Return the mean of the last ``size`` rows; null unless they hold ``size`` non-null values."""
    frame = window.rowsBetween(1 - size, Window.currentRow)
    return F.when(F.count(value).over(frame) == size, F.avg(value).over(frame))


def average_rank(value: Column, partition_cols: list[str]) -> Column:
    """Rank ascending from 1 within a partition; ties get their average rank and nulls stay null."""
    window = Window.partitionBy(*partition_cols).orderBy(value.asc_nulls_last())
    min_rank = F.rank().over(window)
    max_rank = F.count(value).over(window)
    return F.when(value.isNotNull(), (min_rank + max_rank) / 2)
