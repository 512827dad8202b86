"""Tests for toxicity classification and language identification, including held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seatcast.llm import jobs, toxicity
from seatcast.llm.language_id import (
    generate_codewords,
    identify_language,
    train_language_id,
)
from seatcast.llm.ngrams import NgramHasher
from seatcast.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.support import generate_text
from tests.support import copy_with_overrides

LABELLED = "text string, toxic int"
SPOKEN = "text string, lang string"
# Synthetic insults used only in these tests.
TOXIC_WORDS = ["grumbleworth", "snarktrough", "blorfwhistle"]


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = [b"Ab,  ab!", b"", b"\xff", "éa".encode()]
    hasher = NgramHasher((1, 3), bits=20)
    row_ids, feature_ids, counts = hasher.counted(pa.array(texts))
    for index, text in enumerate(texts):
        [(_, unbatched_features)] = hasher.occurrences(pa.array([text]))
        assert dict(
            zip(feature_ids[row_ids == index], counts[row_ids == index])
        ) == Counter(unbatched_features)
    expected = Counter(" ab ab "[i : i + n] for n in (1, 3) for i in range(8 - n))
    assert sorted(counts[row_ids == 0]) == sorted(expected.values())


@pytest.fixture(scope="module")
def insult_model(spark):
    rows = [
        (f"{generate_text(n % 90, n)} {TOXIC_WORDS[n % 3] * (n < 60)}", int(n < 60))
        for n in range(400)
    ]
    rows += [(None, 0), ("", 0), (TOXIC_WORDS[0], None), (TOXIC_WORDS[0], 7), rows[0]]
    return train_toxicity(
        spark.createDataFrame(rows, LABELLED), TrainingConfig(max_rows=300)
    )


def test_flags_single_toxic_word_at_any_position(spark, insult_model):
    toxic_texts = [
        f"{generate_text(50_000, 'long')} {TOXIC_WORDS[1]}",
        f"{TOXIC_WORDS[2].upper()}!",
        *TOXIC_WORDS[:1] * 2,
    ]
    clean_texts = [generate_text(50_000, "long"), generate_text(9, "short"), "", None]
    docs_df = spark.createDataFrame(
        [(t, "x") for t in toxic_texts + clean_texts], "text string, score string"
    )
    scored_rows = score_toxicity(docs_df, insult_model).collect()
    assert [row.predicted for row in scored_rows] == [1] * 4 + [0] * 4
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert drop_toxic(docs_df, insult_model).collect() == [
        (text, "x") for text in clean_texts
    ]
    assert score_toxicity(docs_df.limit(0), insult_model).collect() == []


def test_model_converges_over_all_selected_ngrams_and_threshold_is_inclusive(spark):
    texts = [generate_text(70, n) for n in range(120)]
    labels = np.arange(120) % 3 == 0
    docs_df = spark.createDataFrame(zip(texts, map(int, labels)), LABELLED)
    model = train_toxicity(docs_df, TrainingConfig(least_evidence=-1))
    row_ids, feature_ids = model.ngrams.present(pa.array(map(str.encode, texts)))
    assert (
        list(model.features) == sorted(set(feature_ids))
        and len(model.features) > 10_000
    )

    feature_matrix = np.zeros((120, len(model.features)))
    feature_matrix[row_ids, model.features.searchsorted(feature_ids)] = 1
    toxic_counts, clean_counts = (
        len(row_ids) * x.sum(0) / x.sum() + 1
        for x in (feature_matrix[labels], feature_matrix[~labels])
    )
    scores = 1 / (1 + np.exp(-feature_matrix @ model.weights - model.bias))
    gradient = feature_matrix.T @ ((scores - labels) * np.where(labels, 1.5, 0.75))
    assert model.weights == pytest.approx(
        -gradient * np.log(toxic_counts / clean_counts) ** 2 / 5, abs=1e-3
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.score for row in scored_rows] == pytest.approx(scores, rel=1e-5)
    assert (
        score_toxicity(docs_df, model, scored_rows[1].score).collect()[1].predicted == 1
    )
    assert texts[1] not in [
        row.text for row in drop_toxic(docs_df, model, scored_rows[1].score).collect()
    ]


@pytest.mark.parametrize("limit", [0, 10])
def test_label_join_gives_same_result_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(toxicity, "BROADCAST_LABELS", limit)
    labels = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (None, 1), (9, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs_df = spark.createDataFrame([(n, 7) for n in (1, 2, 3, 4, None)], labels.schema)
    assert sorted(toxicity.with_labels(docs_df, labels).collect()) == [(1, 1), (2, 0)]


@pytest.mark.parametrize(("clean", "share"), [(0, 1 / 2), (8, 1 / 10)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, clean, share
):
    rows = [(generate_text(5, n), 0) for n in range(clean)]
    model = train_toxicity(spark.createDataFrame(rows, LABELLED))
    [row] = score_toxicity(
        spark.createDataFrame([("any", 0)], LABELLED), model
    ).collect()
    assert row.score == pytest.approx(share, abs=1e-3)


def test_toxicity_job_ranks_held_out_documents_without_label_leakage(
    spark, model_dir, tmp_path
):
    scores_df = jobs.rate_toxicity(spark, model_dir)
    labels_df = jobs.table(spark, model_dir, "labels")
    held_out_pdf = scores_df.join(labels_df, "doc_id").where("held_out").toPandas()
    toxic_pdf = held_out_pdf[held_out_pdf.toxic == 1]
    clean_pdf = held_out_pdf[held_out_pdf.toxic == 0]
    assert (
        toxic_pdf.score.to_numpy()[:, None] > clean_pdf.score.to_numpy()
    ).mean() > 0.9
    assert toxic_pdf.predicted.mean() > 0.6 and clean_pdf.predicted.mean() < 0.02

    flip_sql = f"""SELECT doc_id, if(doc_id IN {list(held_out_pdf.doc_id)}, 1 - toxic, toxic) AS toxic
                  FROM labels"""
    rerun_df = jobs.rate_toxicity(
        spark, copy_with_overrides(model_dir, tmp_path / "data", labels=flip_sql)
    )
    assert sorted(rerun_df.collect()) == sorted(scores_df.collect())


@pytest.mark.parametrize("languages", [2, 4, 6, 7, 40])
def test_codewords_have_large_pairwise_hamming_distance(languages):
    codewords = generate_codewords(languages)
    distances = (codewords[:, None] != codewords).mean(axis=2)[
        ~np.eye(languages, dtype=bool)
    ]
    assert distances.min() > 0.3
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def utterance(language: int, num_words: int, seed: object) -> str:
    """Generate text in a synthetic language with its own syllables from a shared alphabet."""
    syllable_rng = random.Random(language)
    syllables = [
        "".join(syllable_rng.choices("aeiouéklmnprstшы語", k=3)) for _ in range(25)
    ]
    word_rng = random.Random(f"{language} {seed}")
    return " ".join("".join(word_rng.choices(syllables, k=2)) for _ in range(num_words))


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [(utterance(n % 9, 40, n), f"l{n % 9}") for n in range(90)]
    rows += [(utterance(0, 40, -n), "l0") for n in range(300)]
    rows += [(None, "l0"), ("123", "digits"), (utterance(1, 40, "x"), None), rows[0]]
    return train_language_id(spark.createDataFrame(rows, SPOKEN))


def test_identifies_rare_languages_despite_class_imbalance(spark, language_model):
    rows = [(utterance(n % 9, 8, f"new {n}"), f"l{n % 9}") for n in range(180)]
    rows.append((utterance(3, 60_000, "long"), "l3"))
    predictions = identify_language(
        spark.createDataFrame(rows, SPOKEN), language_model
    ).collect()
    assert all(row.lang_pred == row.lang and not row.ambiguous for row in predictions)
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_decoding_matches_loop_based_reference(spark, language_model):
    texts = [f"{utterance(n % 9, 2, n)} {utterance(n % 4, 2, -n)}" for n in range(40)]
    docs_df = spark.createDataFrame([(text, None) for text in texts], SPOKEN)
    model = language_model
    for row in identify_language(docs_df, model).collect():
        [(_, features)] = model.ngrams.occurrences(pa.array([row.text.encode()]))
        margins = [
            np.mean([float(bit_weights[feature]) for feature in features])
            for bit_weights in model.weights
        ]
        losses = [
            sum(
                weight * np.exp(-bit * margin)
                for weight, bit, margin in zip(*language_params, margins)
            )
            for language_params in zip(model.trust, model.code)
        ]
        assert row.lang_pred == model.languages[np.argmin(losses)]
        assert row.score == pytest.approx(
            min(losses) ** -4 / sum(loss**-4 for loss in losses)
        )


def test_decoding_corrects_bit_errors(language_model):
    margins = language_model.code.astype(float)
    margins[:, :5] *= -1
    assert language_model.losses(margins).argmin(axis=1).tolist() == list(range(9))


def test_mixed_unknown_and_non_alphabetic_texts_are_ambiguous(spark, language_model):
    mixed_text = f"{utterance(1, 900, 0)} {utterance(2, 900, 0)}"
    texts = [mixed_text, "αβγδε ζηθικ λμξπφ", None, "", "12 + 3!"]
    docs_df = spark.createDataFrame(
        [(t, "x") for t in texts], "text string, score string"
    )
    predictions = identify_language(docs_df, language_model).collect()
    assert all(row.ambiguous for row in predictions)
    assert (
        predictions[0].lang_pred in ("l1", "l2")
        and predictions[1].lang_pred in language_model.languages
    )
    assert [(row.lang_pred, row.score) for row in predictions[2:]] == [("und", 0)] * 3
    assert identify_language(docs_df.limit(0), language_model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], "und"), ([("word", "only")], "only"), ([("word", "b"), ("word", "a")], "a")],
)
def test_handles_empty_training_set_single_language_and_tie(spark, rows, expected):
    model = train_language_id(spark.createDataFrame(rows, SPOKEN))
    [row] = identify_language(
        spark.createDataFrame([("word", None)], SPOKEN), model
    ).collect()
    assert row.lang_pred == expected and 0 <= row.score <= 1


def test_language_job_classifies_held_out_documents_without_label_leakage(
    spark, model_dir, tmp_path
):
    docs_df = jobs.table(spark, model_dir, "documents")
    held_out_df = (
        jobs.identify_languages(spark, model_dir)
        .join(docs_df, "doc_id")
        .where("held_out")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )
    held_out_ids = [row.doc_id for row in held_out_df.collect()]
    relabel_sql = f"SELECT * REPLACE (if(doc_id IN {held_out_ids}, 'xx', lang) AS lang) FROM documents"
    data_dir = copy_with_overrides(model_dir, tmp_path / "data", documents=relabel_sql)
    rerun_df = jobs.identify_languages(spark, data_dir).where("held_out")
    assert sorted(rerun_df.collect()) == sorted(
        held_out_df.select(*rerun_df.columns).collect()
    )
