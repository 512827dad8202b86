"""A toxicity classifier: logistic regression on naive Bayes features (Wang and Manning, 2012).

Features are binary indicators of character n-grams, so an insult counts as much in a long text as
in a short one. Each feature is scaled by its naive Bayes log-count ratio. With a uniform L2
penalty, this regularizes class-discriminative n-grams less than the others.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.arrays import get_binary_buffers, expand_counts
from seatcast.llm.frames import stage, utf8_bytes
from seatcast.llm.ngrams import NgramHasher
from seatcast.llm.text import iter_text_chunks

TOXICITY_THRESHOLD = 0.7
# Maximum number of label rows to broadcast. Each row is only an id and a 0/1 label.
BROADCAST_LABELS = 2_000_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Log-count ratios are computed over all labelled texts. N-grams with a G-test statistic of at
    least ``least_evidence`` are selected as features. The regression is then fitted on a seeded
    sample of distinct texts, capped at ``max_rows`` rows and ``max_entries`` nonzero entries.
    """

    ngrams: NgramHasher = NgramHasher(sizes=(4, 5, 6), bits=22)
    smoothing: float = 1.0
    least_evidence: float = 10.0
    max_rows: int = 50_000
    max_entries: int = 10_000_000
    penalty: float = 5.0
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over n-gram ``features``, with ``weights`` pre-scaled by log-count ratio."""

    ngrams: NgramHasher
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self, text_col: str = "text") -> Column:
        """Return a column with the probability that the text in ``text_col`` is toxic."""

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(self.ngrams.features, np.float32)
            weights[self.features] = self.weights
            for texts in batches:
                logits = np.full(len(texts), self.bias)
                for chunk in iter_text_chunks(texts):
                    row_idx, feature_idx = self.ngrams.present(texts[chunk])
                    logits[chunk] += np.bincount(
                        row_idx, weights[feature_idx], len(logits[chunk])
                    )
                yield pa.array(_sigmoid(logits))

        return score(utf8_bytes(text_col))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Only the text is used. Null or empty texts have no features and are scored by the bias alone.
    """
    scored = docs.withColumn("score", model.probability(text_col))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the documents that score strictly below ``threshold``, with the schema unchanged.

    Null or empty texts are scored by the bias alone, and long texts are scored in full. Duplicate
    rows are all kept or all dropped. Empty input produces empty output.
    """
    return docs.where(model.probability(text_col) < threshold)


def with_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic"
) -> DataFrame:
    """Inner-join documents with their 0/1 labels, resolving conflicting labels to 1.

    Up to ``BROADCAST_LABELS`` labels are broadcast to avoid shuffling the corpus.
    """
    valid_labels = labels.where(F.col(label_col).isin(0, 1))
    deduped_labels = stage(
        valid_labels.groupBy(id_col).agg(F.max(label_col).alias(label_col))
    )
    should_broadcast = deduped_labels.count() <= BROADCAST_LABELS
    return docs.drop(label_col).join(
        F.broadcast(deduped_labels) if should_broadcast else deduped_labels, id_col
    )


def train_toxicity(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on texts labelled 1 (toxic) or 0, ignoring rows with a null or any other label.

    Class weights are balanced, so a threshold means the same however rare toxic labels are.
    Duplicate rows all count towards the log-count ratios but are deduplicated for the regression.
    With only one class, the model has no features and predicts the smoothed toxic rate for every
    text, or 0.5 if there are no rows.
    """
    label = F.col(label_col).cast("int")
    rows = labelled.select(utf8_bytes(text_col).alias("text"), label.alias("label"))
    rows = stage(rows.where("label IN (0, 1)"))
    features, ratios = _compute_log_count_ratios(rows, config)
    row_idx, col_idx, labels = _sample_training_data(rows, features, config)
    weights, bias = _fit_logistic(row_idx, col_idx, ratios, labels, config.penalty)
    return ToxicityModel(config.ngrams, features, weights * ratios, bias)


def _compute_log_count_ratios(
    rows: DataFrame, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test and return them with their toxic-to-clean log-count ratios."""
    ngram_counts = config.ngrams.tallies(rows, once_per_text=True)
    classes = {"toxic": F.col("label"), "clean": 1 - F.col("label")}
    class_sums = [
        F.sum(F.col("count") * indicator).alias(name)
        for name, indicator in classes.items()
    ]
    counts = stage(ngram_counts.groupBy("feature").agg(*class_sums))
    totals = dict(zip(classes, counts.agg(*map(F.sum, classes)).first()))
    if not all(totals.values()):
        return np.zeros(0, np.int64), np.zeros(0)

    # Pseudo-counts are proportional to the class totals, so an unseen feature has a ratio of 1.
    shares = {name: total / sum(totals.values()) for name, total in totals.items()}
    toxic, clean = (
        F.col(name) / share + config.smoothing for name, share in shares.items()
    )
    feature_total = F.col("toxic") + F.col("clean")
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(F.col(name) / (share * feature_total)))
        for name, share in shares.items()
    )
    # Safe to collect to the driver: the row count is bounded by the n-gram hash space.
    selected = counts.where(g_statistic >= config.least_evidence)
    ratio_table = (
        selected.select("feature", F.log(toxic / clean)).toArrow().sort_by("feature")
    )
    return ratio_table[0].to_numpy(), ratio_table[1].to_numpy()


def _sample_training_data(
    rows: DataFrame, features: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample texts and return their sparse feature matrix as (row, column) indices, plus labels."""

    @F.arrow_udf("binary")
    def encode_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_to_col = np.full(config.ngrams.features, -1, np.int32)
        feature_to_col[features] = np.arange(len(features))
        for texts in batches:
            packed_rows = []
            for chunk in iter_text_chunks(texts):
                row_idx, feature_idx = config.ngrams.present(texts[chunk])
                is_selected = feature_to_col[feature_idx] >= 0
                row_ends = row_idx[is_selected].searchsorted(
                    np.arange(1, len(texts[chunk]))
                )
                packed_rows += map(
                    bytes, np.split(feature_to_col[feature_idx[is_selected]], row_ends)
                )
            yield pa.array(packed_rows, pa.binary())

    rows = rows.withColumn("lot", F.xxhash64(F.lit(config.seed), "text", "label"))
    lowest_hashes = rows.select("lot").distinct().orderBy("lot").limit(config.max_rows)
    candidates = rows.where(F.col("lot") <= lowest_hashes.agg(F.max("lot")).first()[0])
    encoded = stage(
        candidates.select(
            "lot", "label", encode_features("text").alias("own")
        ).distinct()
    )
    entry_counts = (
        encoded.select("lot", (F.length("own") / 4).alias("entries"))
        .toArrow()
        .sort_by("lot")
    )
    sampled_hashes = entry_counts["lot"].to_numpy()[
        np.cumsum(entry_counts["entries"]) <= config.max_entries
    ]
    max_hash = F.lit(int(sampled_hashes[-1]) if len(sampled_hashes) else None)
    sample = encoded.where(F.col("lot") <= max_hash).toArrow().sort_by("lot")
    data, offsets = get_binary_buffers(sample["own"].combine_chunks())
    col_idx = data.view(np.int32).astype(np.intp)
    return expand_counts(np.diff(offsets) // 4)[0], col_idx, sample["label"].to_numpy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression and return its weights and bias.

    The bias is not regularized; one featureless row per class is added to keep it finite.
    """
    class_counts = np.bincount(labels, minlength=2)
    sample_weights = np.r_[
        len(labels) / (np.count_nonzero(class_counts) * class_counts[labels]), 1, 1
    ]
    labels = np.r_[labels, 0, 1]

    def loss_and_gradient(point: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = point[:-1], point[-1]
        logits = np.bincount(row_idx, (weights * scales)[col_idx], len(labels)) + bias
        residuals = sample_weights * (_sigmoid(logits) - labels)
        loss = sample_weights @ (np.logaddexp(0, logits) - logits * labels)
        weight_grad = (
            np.bincount(col_idx, residuals[row_idx], len(scales)) * scales
            + penalty * weights
        )
        return (
            loss + penalty / 2 * weights @ weights,
            np.r_[weight_grad, residuals.sum()],
        )

    point = _minimize_lbfgs(loss_and_gradient, np.zeros(len(scales) + 1))
    return point[:-1], float(point[-1])


def _minimize_lbfgs(
    objective: Callable, point: np.ndarray, max_steps: int = 300
) -> np.ndarray:
    """Minimize a strictly convex function using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(point), deque(maxlen=10)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -gradient @ direction < 1e-7 * loss:
            break
        while (trial := objective(point + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
    return point
