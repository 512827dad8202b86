"""Tests for the corpus pipeline, from raw documents to shards."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seatcast.llm import jobs
from seatcast.llm.frames import stage
from tests.llm.support import replace_words, generate_text
from tests.support import copy_with_overrides


def test_each_stage_transforms_expected_rows_and_passes_through_edge_cases(
    spark, model_dir
):
    documents, labels = (
        jobs.table(spark, model_dir, name) for name in ("documents", "labels")
    )
    toxic_text = " ".join(
        r.text for r in documents.join(labels, "doc_id").where("toxic = 1").take(9)
    )
    benchmark_text = jobs.table(spark, model_dir, "benchmark").first().text
    story = generate_text(300, "story")
    texts = {
        1: toxic_text,
        2: story,
        3: story,
        4: replace_words(story, 2, 0),
        5: f"{generate_text(90, 1)} {benchmark_text} {generate_text(90, 2)}",
        6: None,
        7: "",
        8: generate_text(30_000, "long"),
        None: generate_text(50, "no id"),
        **{n: generate_text(900, n) for n in range(10, 50)},
    }
    rows = [
        (n, text, None, "web" if n and n % 2 else None, None)
        for n, text in texts.items()
    ]
    docs = spark.createDataFrame([*rows, rows[-1]], documents.schema)
    extra_columns = ["score", "row", "digest", "key", "copies", "taken", "size", "doc"]
    docs = docs.withColumns(dict.fromkeys(extra_columns, F.lit("own")))

    removed_ids, schema = {}, docs.dtypes
    for name, transform in corpus_pipeline.STAGES[:3]:
        ids_before = Counter(row.doc_id for row in docs.collect())
        docs = stage(transform(spark, docs, model_dir))
        removed_ids[name] = sorted(
            ids_before - Counter(row.doc_id for row in docs.collect())
        )
        assert docs.dtypes == schema
    assert removed_ids == {
        "toxicity": [1],
        "near_duplicates": [3, 4, 7, 49],
        "decontamination": [5],
    }

    def count_words(df):
        return sum(len((row.text or "").split()) for row in df.collect())

    mixed = stage(corpus_pipeline.mixed(spark, docs, model_dir))
    assert mixed.dtypes == schema and set(Counter(mixed.collect()).values()) == {1, 2}
    assert count_words(mixed) == pytest.approx(1.5 * count_words(docs), abs=16_000)
    sharded = corpus_pipeline.sharded(spark, mixed, model_dir).collect()
    assert Counter(row[:-2] for row in sharded) == Counter(mixed.collect())
    assert len({(row.shard, row.slot) for row in sharded}) == len(sharded)


def test_run_fills_all_shards_with_deduplicated_texts_sampled_at_most_twice(
    spark, sample_dir
):
    result = corpus_pipeline.run(spark, sample_dir).toPandas()
    assert set(result.shard) == set(range(8))
    assert result.groupby("text").doc_id.nunique().max() == 1
    assert result.doc_id.value_counts().max() == 2 and result.doc_id.nunique() > 100


def test_run_handles_empty_corpus(spark, sample_dir, tmp_path):
    data_dir = copy_with_overrides(
        sample_dir, tmp_path / "data", documents="FROM documents LIMIT 0"
    )
    assert (
        corpus_pipeline.run(spark, data_dir).select("doc_id", "shard", "slot").collect()
        == []
    )
