"""Data quality jobs that check the inputs before feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from seatcast.operators import audits
from seatcast.sources.dataset import Dataset


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ledger data quality metrics per route.

    Counts duplicate rows, rows with null counts, ``dbd`` mismatches, decreases in the cumulative
    counts, and distinct attribute sets.
    """
    return audits.count_ledger_faults(Dataset(spark, data_dir).ledger)


def journey_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which journeys would lack booking features and which are labelled or to be scored."""
    dataset = Dataset(spark, data_dir)
    return audits.compute_journey_coverage(
        dataset.ledger, dataset.labelled, dataset.scoring
    )
