"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword of +1 and -1 bits. For each bit, a linear classifier on
character n-grams separates the +1 languages from the -1 languages. The predicted language is the
one whose codeword is nearest to the classifier margins under loss-weighted decoding (Escalera,
Pujol and Radeva, 2010): each bit's exponential loss is weighted by its classifier's training
accuracy on that language.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.arrow import to_list_array
from seatcast.llm.frames import utf8_bytes, with_struct_fields
from seatcast.llm.ngrams import NgramHasher
from seatcast.llm.text import is_letter, iter_text_chunks

UNDETERMINED_LANG = "und"
MAX_LANGUAGES = 256
AMBIGUITY_THRESHOLD = 0.1
DEFAULT_NGRAMS = NgramHasher(sizes=(1, 2, 3), bits=16, keep=is_letter)
_MAX_EXHAUSTIVE_LANGUAGES = 6
# Weight of the average profile when smoothing each language's n-gram profile.
_BACKGROUND_WEIGHT = 0.01
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


def generate_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Return a code matrix with one row of +1 and -1 bits per language.

    Small language sets use an exhaustive code, with one bit per binary partition. Larger sets use
    the best-separated of many random codes, with ``ceil(10 * log2(num_languages))`` bits.
    """
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        partitions = np.arange(1, max(2, 2**num_languages // 2))
        return 1 - 2 * (partitions >> np.arange(num_languages)[:, None] & 1)
    rng = np.random.default_rng(seed)
    num_bits = math.ceil(10 * math.log2(num_languages))
    balanced_code = np.tile(1 - 2 * (np.arange(num_languages)[:, None] % 2), num_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[~np.eye(num_languages, dtype=bool)].max(),
    )


@dataclass(frozen=True)
class LanguageIdModel:
    """A codeword per language, n-gram ``weights`` per bit, and bit reliabilities in ``trust``."""

    ngrams: NgramHasher
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each classifier's margin for each text: its mean weight over the text's n-grams."""
        result = np.zeros((len(texts), len(self.weights)))
        for chunk in iter_text_chunks(texts):
            text_idx, features, counts = self.ngrams.counted(texts[chunk])
            starts = np.flatnonzero(np.diff(text_idx, prepend=-1))
            sums = [
                np.add.reduceat(weights[features] * counts, starts)
                for weights in self.weights
            ]
            result[chunk.start + text_idx[starts]] = (
                sums / np.add.reduceat(counts, starts)
            ).T
        return result

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text's margins against each codeword."""
        margins = np.clip(margins, -30, 30)
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T


def train_language_id(
    docs: DataFrame,
    ngrams: NgramHasher = DEFAULT_NGRAMS,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdModel:
    """Train a model on all documents that have a language label and at least one letter.

    Duplicate rows are not removed. Only aggregated counts are collected to the driver. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    lang = F.col(lang_col).cast("string")
    valid_df = docs.where(lang.isNotNull() & _has_letter(text_col))
    language_rows = valid_df.select(lang).distinct().limit(MAX_LANGUAGES + 1).collect()
    if len(language_rows) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages")
    languages = sorted(name for (name,) in language_rows)
    label = F.array_position(F.lit(languages).cast("array<string>"), lang) - 1
    train_df = valid_df.select(label.alias("label"), utf8_bytes(text_col).alias("text"))

    code = generate_codewords(len(languages))
    weights = _fit_bit_classifiers(
        _build_language_profiles(train_df, len(languages), ngrams), code
    )
    model = LanguageIdModel(ngrams, languages, code, weights, np.ones(code.shape))
    return replace(model, trust=_compute_bit_reliability(train_df, model))


def identify_language(
    docs: DataFrame,
    model: LanguageIdModel,
    ambiguity: float = AMBIGUITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, based on the text alone.

    The score is the predicted language's normalized weight, with each language weighted by
    ``loss ** -4``. A prediction is ambiguous if the second-lowest loss is within a relative margin
    of ``ambiguity`` of the lowest, or if no codeword fits better than it would with all-zero
    margins. Ties are broken by language name.

    Null texts and texts without letters are labeled ``und`` with score 0, as is every text if the
    model has no languages.
    """

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        is_valid = has_letter.to_numpy(zero_copy_only=False) & bool(model.languages)
        predictions = np.full(len(texts), UNDETERMINED_LANG, object)
        score = np.zeros(len(texts))
        ambiguous = np.ones(len(texts), bool)
        if is_valid.any():
            losses = model.losses(model.margins(texts.filter(is_valid)).round(9))
            best_loss, second_loss = np.sort(
                np.c_[losses, np.full(len(losses), np.inf)]
            )[:, :2].T
            predictions[is_valid] = np.array(model.languages, object)[
                losses.argmin(axis=1)
            ]
            score[is_valid] = 1 / ((best_loss[:, None] / losses) ** 4).sum(axis=1)
            ambiguous[is_valid] = (second_loss <= (1 + ambiguity) * best_loss) | (
                best_loss >= 1
            )
        columns = [
            pa.array(predictions, pa.string()),
            pa.array(score),
            pa.array(ambiguous),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))

    return with_struct_fields(
        docs, predict(utf8_bytes(text_col), _has_letter(text_col))
    )


def _has_letter(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def _build_language_profiles(
    train_df: DataFrame, num_languages: int, ngrams: NgramHasher
) -> np.ndarray:
    """Return each language's probability distribution over the n-gram features."""
    totals_df = ngrams.tallies(train_df).groupBy("label", "feature").agg(F.sum("count"))
    label, feature, count = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    counts = np.zeros((num_languages, ngrams.features))
    counts[label, feature] = count
    return counts / counts.sum(axis=1, keepdims=True)


def _fit_bit_classifiers(profiles: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Fit n-gram weights per bit so that each language's expected margin matches its code bit.

    The weights are a least-squares combination of the languages' log-likelihood ratios.
    """
    background = profiles.sum(axis=0) / max(len(profiles), 1)
    lift = np.divide(
        profiles, background, out=np.ones_like(profiles), where=background > 0
    )
    log_ratios = np.log((1 - _BACKGROUND_WEIGHT) * lift + _BACKGROUND_WEIGHT)
    log_ratios -= log_ratios.sum(axis=0) / max(len(profiles), 1)
    basis = np.vstack([log_ratios, np.ones(profiles.shape[1])])
    coefficients = np.linalg.pinv(profiles @ basis.T, rcond=1e-6) @ code
    return (coefficients.T @ basis).astype(np.float32)


def _compute_bit_reliability(train_df: DataFrame, model: LanguageIdModel) -> np.ndarray:
    """Return each classifier's smoothed accuracy, normalized to sum to 1 for each language."""

    @F.arrow_udf("array<boolean>")
    def check_bits(texts: pa.Array, labels: pa.Array) -> pa.Array:
        return to_list_array(model.margins(texts) * model.code[labels.to_numpy()] > 0)

    outcomes_df = train_df.select(
        "label", F.posexplode(check_bits("text", "label")).alias("bit", "right")
    )
    correct_counts = np.ones(model.code.shape)
    for label, bit, count in (
        outcomes_df.groupBy("label", "bit").agg(F.count_if("right")).collect()
    ):
        correct_counts[label, bit] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
