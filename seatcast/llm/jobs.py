"""Batch jobs that run the corpus operators on full tables in a data directory.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding,
label), each stored as ``<name>.parquet``.
"""

import hashlib
import os
from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions.arrays import array_literal
from seatcast.llm import mixing, toxicity, warc
from seatcast.llm.clustering import assign_clusters, fit_centroids
from seatcast.llm.decontamination import find_leaks
from seatcast.llm.embedding_dedup import find_near_duplicate_vectors
from seatcast.llm.frames import left_join_null_safe, stage, utf8_bytes
from seatcast.llm.html_extraction import extract_main_text
from seatcast.llm.jaccard_join import cluster_by_jaccard
from seatcast.llm.language_id import identify_language, train_language_id
from seatcast.llm.sharding import assign_shards
from seatcast.llm.suffix_dedup import remove_duplicate_substrings
from seatcast.llm.token_files import read_tokens, write_tokens
from seatcast.llm.tokenizing import Vocabulary
from seatcast.llm.vector_codes import compress, fit_codebooks
from seatcast.runtime import create_scratch_dir, create_small_df

NUM_SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
# Default data mix: weights assigned to sources round-robin, the token budget relative to the
# corpus size, and the maximum number of passes over any source.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2
# Default tokenizer, which drops whitespace, and the token id appended to every document.
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
# Larger than any page plus its headers, since Spark limits a single value to 2 GiB.
_UNBOUNDED_RECORD_BYTES = 1 << 32


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns it to ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return per-document counts and a hash of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.length(utf8_bytes("text")).cast("long")
    return remove_duplicate_substrings(docs, keep_first=False).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and max similarity."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_leaks(docs, table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.8 on five-word shingles."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return cluster_by_jaccard(docs).select(
        "doc_id", "class_id", "n_links", "class_size"
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on two thirds of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    train_labels = table(spark, data_dir, "labels").where(~_is_in_fold(1, 3))
    return toxicity.train_toxicity(toxicity.with_labels(docs, train_labels))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, fit_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and the number of lines removed by each step."""
    extracted = extract_main_text(
        table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    length = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", length, "n_differenced", "n_marked"
    )


def link_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component at cosine similarity 0.98 within its label."""
    linked = find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), within="label"
    )
    return linked.select(
        "vec_id", "n_links", F.col("component_id").cast("long"), "kept"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    predictions = identify_language(docs, train_language_id(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files under ``warc`` and return the page listing read back."""
    warc_dir = f"{out_dir or create_scratch_dir(spark)}/warc"
    warc.write_warc(table(spark, data_dir, "pages"), warc_dir)
    read_result = warc.read_warc(
        spark, warc_dir, with_payloads=False, max_member_bytes=_UNBOUNDED_RECORD_BYTES
    )
    if gap := read_result.gaps.first():
        raise OSError(
            f"An archive that was just written does not read back whole: {gap}"
        )
    return warc.extract_captured_pages(read_result.records)


def stored_size_bytes() -> Column:
    """Return a document's size in a shard: its UTF-8 text plus one separator byte."""
    return F.length(utf8_bytes("text")).cast("long") + 1


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across eight shards of roughly equal byte size."""
    docs = table(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        stored_size_bytes().alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.xxhash64(utf8_bytes("text")).alias("text_hash"),
    )
    sharded = assign_shards(
        docs,
        F.col("size"),
        SHARD_DIMENSIONS,
        shards=NUM_SHARDS,
        group=F.col("text_hash"),
    )
    size_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def compute_default_mix_targets(corpus: mixing.Corpus) -> dict[mixing.Source, float]:
    """Return the target token count for each source in the default mix."""
    sizes = corpus.source_sizes
    weights = dict(zip(sizes, cycle(MIX_WEIGHTS)))
    return mixing.compute_capped_targets(
        sizes, weights, MIX_BUDGET * corpus.total, MIX_MAX_PASSES
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mix, with its source's target."""
    size = mixing.word_count(F.col("text")).alias("size")
    docs = table(spark, data_dir, "documents").select("doc_id", "source", size)
    corpus = mixing.Corpus.of(docs, F.array("source"), F.col("size"), F.col("doc_id"))
    targets = compute_default_mix_targets(corpus)
    source_rows = [
        (name, size, targets[name]) for name, size in corpus.source_sizes.items()
    ]
    sources = create_small_df(
        spark, source_rows, "name string, source_size long, target double"
    )
    mixed = mixing.sample_mixture(corpus, targets, MIX_MAX_PASSES)
    joined = mixed.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))
    return joined.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def _sha256(numbers: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, numbers.flat)).encode()).hexdigest()


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of eight clusters, with inertia and a hash of its centroid."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    centroids = fit_centroids(vectors)
    assigned = stage(assign_clusters(vectors, centroids).drop("embedding"))
    inertia = dict.fromkeys(range(len(centroids.vectors)), 0)
    inertia |= assigned.groupBy("cluster").sum("distance").collect()
    centroid_hashes = array_literal(map(_sha256, centroids.vectors), "string")
    return assigned.select(
        "*",
        F.get(array_literal(inertia.values(), "long"), "cluster").alias(
            "cluster_inertia"
        ),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        F.get(centroid_hashes, "cluster").alias("centroid_sha256"),
    )


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents' token ids under ``tokens`` and return the document listing read back.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    tokens_dir = f"{out_dir or create_scratch_dir(spark)}/tokens"
    docs = table(spark, data_dir, "documents")
    write_tokens(
        docs, tokens_dir, Vocabulary.load(tokenizer_path, EOS_TOKEN_ID, by_words=True)
    )
    return read_tokens(spark, tokens_dir, with_ids=False)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's four-byte code, quantization error, label total and codebook hash."""
    vectors = table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = fit_codebooks(vectors)
    encoded = stage(compress(vectors, codebooks).drop("embedding"))
    label_errors = stage(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return left_join_null_safe(encoded, label_errors, label=F.col("label")).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(_sha256(codebooks.entries)).alias("codebooks_sha256"),
    )
