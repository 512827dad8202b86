"""Tests for operators: known values, large-group code paths and approximation error bounds."""

from math import inf, nan

import numpy as np
import pytest

from seatcast.columns import JOURNEY_KEYS
from seatcast.operators import curves, journeys, ordering, seasons
from seatcast.plans.journeys import journey_route_attributes, train_sample
from seatcast.plans.shared_sql import SNAPSHOTS
from seatcast.runtime import materialise
from seatcast.sources.dataset import Dataset
from tests.support import assert_same_rows, approx_equal, day, run_sql


def test_booking_curve_measures_match_expected_values(spark):
    points = zip(
        [20, 19, 18, 17, 16, 15, 14], [0, 0, 2, 2, 5, 9, 99], [4, 9, 9, 19, 24, 29, 99]
    )
    ledger_df = spark.createDataFrame(
        [
            (1, 2, day(30), day(30 - dbd), dbd, float(seats), float(searches))
            for dbd, seats, searches in points
        ]
        * 2,
        [*JOURNEY_KEYS, "doi", "dbd", "cumsum_seatcount", "cumsum_searchcount"],
    )
    expected = {
        "seatcount_acceleration": [None, None, 2, -2, 3, 1],
        "seatcount_growth_rate": [None, nan, inf, 0, 1.5, 0.8],
        "booking_conversion_rate": [0, 0, 0.2, 0.1, 0.2, 0.3],
        "seatcount_diff_cummean": [None, 0, 2 / 3, 0.5, 1, 1.5],
        "seatcount_rank_in_route_doj": [1.5, 1.5, 3.5, 3.5, 5, 6],
        "seatcount_rolling_q80_5": [None, None, None, None, 2, 5],
    }
    rows = (
        curves.with_measures(curves.snapshots(ledger_df), list(expected))
        .orderBy("doi")
        .collect()
    )
    for name, values in expected.items():
        assert [row[name] for row in rows] == approx_equal(values), name


def test_holiday_distances_exclude_journey_date(spark):
    holidays_df = spark.createDataFrame([day(10), day(10), day(11), None], "date").toDF(
        "holiday_date"
    )
    dates_df = spark.createDataFrame([(day(n),) for n in (-400, 8, 10, 12)], ["doj"])
    result_df = (
        seasons.with_holidays(dates_df, holidays_df)
        .orderBy("doj")
        .select(*seasons.HOLIDAY_DEFAULTS)
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (0, 365, 365, 0, 0),
        (0, 2, 365, 2, 0),
        (1, 1, 365, 1, 0),
        (0, 365, 1, 0, 2),
    ]


def test_stack_unstack_round_trip_preserves_journeys(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    labelled_df, scoring_df = journeys.unstack(
        journeys.stack(dataset.labelled, dataset.scoring)
    )
    assert_same_rows(labelled_df.select(*dataset.labelled.columns), dataset.labelled)
    assert_same_rows(scoring_df.select(*dataset.scoring.columns), dataset.scoring)


def test_training_sample_is_uniform_and_ignores_row_order(spark, model_dir):
    population_pdf = train_sample(spark, model_dir).toPandas()
    sample_df = train_sample(spark, model_dir, size=1200)
    reordered_df = spark.createDataFrame(population_pdf[::-1]).repartition(3)
    assert_same_rows(
        sample_df, journeys.sample_deterministically(reordered_df, JOURNEY_KEYS, 1200)
    )
    sample_pdf = sample_df.toPandas()
    assert len(sample_pdf.drop_duplicates()) == 1200
    proportions = [
        pdf["srcid"].value_counts(normalize=True)
        for pdf in (sample_pdf, population_pdf)
    ]
    assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.03


def test_bucketed_ranks_are_exact_for_any_double(spark):
    values = [-inf, -1e300, -5.0, -1e-300, *[0.0] * 50]
    values += [1e-9, 1.0, 1.0 + 1e-15, 1e300, inf, nan, None]
    df = spark.createDataFrame(
        [(0, n, v) for n, v in enumerate(values)], ["g", "n", "x"]
    )
    ranked_rows = (
        ordering.with_average_ranks(df, ["g"], {"rank": "x"}).orderBy("n").collect()
    )
    assert [row["rank"] for row in ranked_rows] == [
        1,
        2,
        3,
        4,
        *[29.5] * 50,
        *range(55, 61),
        None,
    ]


@pytest.fixture(scope="module")
def snapshots(model_dir):
    pdf = run_sql(model_dir, f"WITH {SNAPSHOTS} FROM snapshots").to_pandas()
    return pdf.assign(booking_conversion_rate=pdf.seats / (1 + pdf.searches))
