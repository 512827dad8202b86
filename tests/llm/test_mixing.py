"""Tests for source mixing: target sizes, min-cost flow allocation and document sampling."""

from collections import Counter
from itertools import cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatcast.llm import jobs, mixing
from tests.llm.support import with_conflicting_columns

DOCS_SCHEMA = "doc_id long, sources array<string>, size long"
SOURCE_PATTERNS = [("a",), ("a", "b"), ("b", "c"), ("c",)]


def make_corpus(docs):
    return mixing.Corpus.of(docs, F.col("sources"), F.col("size"), F.col("doc_id"))


def test_capped_targets_redistribute_excess():
    sizes = {"a": 10, "b": 45, "c": 500, "d": 500}
    weights = {"a": 2, "b": 1, "c": 1}
    assert mixing.compute_capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 90,
        "c": 190,
        "d": 0,
    }


@settings(deadline=None, max_examples=40)
@given(
    st.tuples(*[st.sampled_from([0, 1, 2])] * 4), st.tuples(*[st.integers(0, 5)] * 3)
)
def test_route_finds_min_cost_max_flow(sizes, targets):
    sizes, targets = dict(zip(SOURCE_PATTERNS, sizes)), dict(zip("abc", targets))
    edges = [(pattern, source) for pattern in SOURCE_PATTERNS for source in pattern]

    def score_flow(amounts):
        supplied, received = Counter(), Counter()
        for (pattern, source), amount in zip(edges, amounts):
            supplied[pattern] += amount
            received[source] += amount
        feasible = received <= Counter(targets) and all(
            supplied[p] <= 2 * sizes[p] for p in sizes
        )
        costs = [
            (token + 1) / sizes[p]
            for p in sizes
            if feasible
            for token in range(supplied[p])
        ]
        return feasible, sum(amounts), -sum(costs), -sum(cost**3 for cost in costs)

    flow = mixing.route(sizes, targets, max_passes=2)
    best_score = max(
        map(
            score_flow,
            product(*(range(2 * sizes[pattern] + 1) for pattern, _ in edges)),
        )
    )
    assert (
        score_flow([flow[source][pattern] for pattern, source in edges]) == best_score
    )


def test_shared_documents_are_assigned_to_minimize_repeats(spark):
    rows = [(n, [["web"], ["web", "law"], ["law"]][n // 100], 10) for n in range(300)]
    mixed = mixing.sample_mixture(
        make_corpus(spark.createDataFrame(rows, DOCS_SCHEMA)),
        {"web": 1000, "law": 2000},
    )
    actual = sorted(
        mixing.explode_copies(mixed).select("doc_id", "drawn_for").collect()
    )
    assert actual == [(n, "web" if n < 100 else "law") for n in range(300)]


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = spark.createDataFrame(
        [(n, ["a"], 1 + n % 7) for n in range(400)], DOCS_SCHEMA
    )

    def sample_rows(df, seed):
        mixed = mixing.sample_mixture(make_corpus(df), {"a": 500}, seed=seed)
        return sorted(mixed.where("copies = 1").collect())

    baseline = sample_rows(docs, 1)
    assert sum(row.taken for row in baseline) == pytest.approx(500, abs=4)
    assert baseline == sample_rows(docs.repartition(5), 1) != sample_rows(docs, 2)


def test_handles_nulls_duplicates_column_conflicts_and_empty_input(spark):
    rows = [(1, ["a", "a"], 10)] * 100 + [
        (None, [None], 10**10),
        (2, None, 5),
        (3, [], 5),
    ]
    rows += [(4, ["empty"], None), (5, ["empty"], 0)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "copies", "lot", "row", "row_id"
    )
    mixed = mixing.sample_mixture(
        make_corpus(docs), {"a": 1300, None: 10**12, "empty": 9, "absent": 9}
    )
    assert Counter(mixed.select("doc_id", "lot", "copies").collect()) == {
        (1, "x", 1): 70,
        (1, "x", 2): 30,
        (None, "x", 2): 1,
        **{(n, "x", 0): 1 for n in (2, 3, 4, 5)},
    }
    assert (
        mixing.sample_mixture(make_corpus(docs.limit(0)), {"a": 5})
        .select("taken")
        .collect()
        == []
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t\r\n", "a\x0bb\x0cc", "a b c", "word " * 200_000]
    counts = spark.createDataFrame(zip(texts), ["text"]).select(
        mixing.word_count(F.col("text"))
    )
    assert [count for (count,) in counts.collect()] == [0, 0, 0, 3, 1, 200_000]


def test_job_samples_each_source_close_to_its_target(spark, model_dir):
    result = jobs.mix_sources(spark, model_dir).toPandas()
    sources = result.groupby("source").agg(
        {"size": "max", "source_size": "first", "target": "first", "taken": "sum"}
    )
    assert len(result) == 1000 and (result.taken <= 2 * result["size"]).all()
    assert sources.target.sum() == pytest.approx(1.5 * result["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2 + 1).all()
    weights = [weight for weight, _ in zip(cycle((3, 1, 2)), sources.index)]
    scale = (sources.target / weights).max()
    expected = [
        min(scale * weight, 2 * size)
        for weight, size in zip(weights, sources.source_size)
    ]
    assert list(sources.target) == pytest.approx(expected)
