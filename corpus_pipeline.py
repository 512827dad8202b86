"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Part of ``seatcast.llm``. Each stage takes the output of the previous stage and the data directory
that holds its auxiliary tables. All stages except the last preserve the ``documents`` schema.

In every stage, texts are never truncated, empty input gives empty output, and extra columns pass
through regardless of name. Only ``shard`` and ``slot`` are overwritten, by the final stage.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm import jobs, mixing
from seatcast.llm.decontamination import drop_contaminated
from seatcast.llm.frames import run_staged_steps, utf8_bytes
from seatcast.llm.jaccard_join import drop_near_duplicates
from seatcast.llm.sharding import assign_shards
from seatcast.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in ``sf_dir``.

    Only the text is scored, so duplicate rows are kept or dropped together. Null or empty text is
    scored by the classifier's bias term. A score equal to the threshold counts as toxic.
    """
    return drop_toxic(docs, jobs.fit_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null and empty texts are duplicates of each other. Duplicate rows are reduced to one. A row with
    a null id is kept only if its group has no non-null id.
    """
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. A similarity
    equal to the threshold counts as contamination. If the benchmark is empty, nothing is dropped.
    """
    return drop_contaminated(docs, jobs.table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target weight.

    A null source is treated as a separate source and sorts last. Null or empty text has no words
    and therefore zero weight. Duplicate rows are counted separately, and ties are broken by a
    seeded hash of id and text.
    """
    nested_docs = docs.select(F.struct("*").alias("doc"))
    word_count = mixing.word_count(F.col("doc.text"))
    doc_key = F.struct("doc.doc_id", "doc.text")
    corpus = mixing.Corpus.of(nested_docs, F.array("doc.source"), word_count, doc_key)
    sampled = mixing.sample_mixture(
        corpus, jobs.compute_default_mix_targets(corpus), jobs.MIX_MAX_PASSES
    )
    return mixing.explode_copies(sampled).select("doc.*")


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a ``slot`` within that shard.

    Identical texts, including null and empty ones, go to the same shard unless they exceed its
    capacity. Null metadata sorts first, ties are broken by hash, and each duplicate row gets its
    own slot.
    """
    return assign_shards(
        docs,
        jobs.stored_size_bytes(),
        jobs.SHARD_DIMENSIONS,
        shards=jobs.NUM_SHARDS,
        group=utf8_bytes("text"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging intermediate results as Parquet."""
    steps = (partial(step, spark, sf_dir=sf_dir) for _, step in STAGES)
    return run_staged_steps(jobs.table(spark, sf_dir, "documents"), steps)
