"""Derived key columns: route name and lead-time bin."""

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive lower bound of each lead-time bin, in days; the next bin's start is its exclusive end.
LEAD_BIN_STARTS = (15, 18, 21, 26, 31, 45)
LEAD_BIN_NAMES = [
    f"dbd_{start}_{end}" for start, end in pairwise([*LEAD_BIN_STARTS, "plus"])
]


def route_name() -> Column:
    """Concatenate origin and destination ids with an underscore; null if either is null."""
    return F.concat(
        F.col("srcid").cast("string"), F.lit("_"), F.col("destid").cast("string")
    )


def lead_bin_index(dbd: Column) -> Column:
    """Return the index in ``LEAD_BIN_NAMES`` of the bin that contains the lead time."""
    return sum((dbd >= start).cast("int") for start in LEAD_BIN_STARTS[1:])


def lead_bin_name(index: Column) -> Column:
    """Return the name of the lead-time bin at the given index."""
    return F.get(F.lit(LEAD_BIN_NAMES), index)
