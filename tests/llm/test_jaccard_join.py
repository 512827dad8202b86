"""Tests for the Chosen Path similarity join against brute-force all-pairs Jaccard similarity."""

from collections import Counter
from itertools import combinations

import pytest

from seatcast.llm import jaccard_join, jobs
from seatcast.llm.jaccard_join import (
    ChosenPathConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tests.llm.support import (
    replace_words,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
    words,
)

DOCS_SCHEMA = "doc_id long, text string"


def brute_force_classes(docs):
    """Compare all pairs and return sorted (doc_id, class_id, n_links, class_size) rows."""
    shingle_sets = {}
    for doc_id, text in docs:
        tokens = (text or "").lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))
        }
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if 9 * len(x & y) >= 4 * (len(x) + len(y))
    ]
    class_ids = find_connected_components(shingle_sets, edges)
    degrees = Counter(n for edge in edges for n in edge)
    class_sizes = Counter(class_ids.values())
    return sorted(
        (n, class_ids[n], degrees[n], class_sizes[class_ids[n]]) for n in shingle_sets
    )


def collect_classes(spark, rows, config=ChosenPathConfig()):
    result_df = cluster_by_jaccard(spark.createDataFrame(rows, DOCS_SCHEMA), config)
    return sorted(
        result_df.select("doc_id", "class_id", "n_links", "class_size").collect()
    )


@pytest.mark.parametrize(
    "search", [ChosenPathConfig(), ChosenPathConfig(bucket_limit=4, tile_rows=40)]
)
def test_links_match_brute_force(spark, search):
    base_text = generate_text(120, "hot")
    chain_words = words(400, "chain")
    footer = generate_text(60, "footer")
    long_text = generate_text(40_000, "long")
    texts = [
        *(replace_words(base_text, n % 5, n) for n in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(f"{generate_text(30, n)} {footer}" for n in range(60)),
        *(
            long_text,
            replace_words(long_text, 50, 0),
            base_text.upper().replace(" ", "\n"),
        ),
        *(
            None,
            "",
            "  ",
            "two words",
            "Two  words",
            "two other words",
            "same " * 9,
            "same " * 50,
        ),
    ]
    rows = list(enumerate(texts))
    assert collect_classes(spark, rows, search) == brute_force_classes(rows)


def test_counts_links_in_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_exact_links", None)
    rows = [
        (n, replace_words(generate_text(300, "crowd"), 1, n // 2)) for n in range(400)
    ]
    actual = collect_classes(spark, rows, ChosenPathConfig(tile_rows=30))
    assert actual == [(n, 0, 399, 400) for n in range(400)]


def test_meets_target_recall_at_threshold_and_links_no_pairs_below_it(spark):
    rows = []
    for pair_id in range(400):
        tokens = words(54, pair_id)
        rows += [
            (2 * pair_id, " ".join(tokens)),
            (2 * pair_id + 1, " ".join(tokens[: 44 - pair_id // 300])),
        ]
    link_counts = [row.n_links for row in collect_classes(spark, rows)]
    assert sum(link_counts[:600]) >= 0.99 * 600
    assert not any(link_counts[600:])


def test_higher_recall_requires_more_runs():
    assert (
        ChosenPathConfig(recall=0.5).runs
        < ChosenPathConfig(recall=0.9).runs
        < ChosenPathConfig().runs
    )
    assert ChosenPathConfig(threshold=1).runs == 1


def test_keeps_one_row_per_class_with_duplicate_rows_and_null_ids(spark):
    a, b, c = (generate_text(100, seed) for seed in "abc")
    rows = [
        (5, a),
        (5, a),
        (7, replace_words(a, 1, 0)),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCS_SCHEMA), "key", "row", "digest", "n_links"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        [(5, a), (None, b), (5, c)]
    )
    actual = (
        cluster_by_jaccard(docs_df).select("doc_id", "class_id", "n_links").collect()
    )
    expected = [
        (5, 5, 3),
        (5, 5, 3),
        (7, 5, 3),
        (None, 5, 3),
        *[(None, None, 1)] * 2,
        (5, 5, 0),
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_table(spark):
    assert collect_classes(spark, []) == []


def test_job_matches_brute_force(spark, sample_dir):
    docs = jobs.table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    assert sorted(
        jobs.link_near_duplicates(spark, sample_dir).collect()
    ) == brute_force_classes(docs)
