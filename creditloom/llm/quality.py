"""An NBSVM quality classifier: a linear SVM on naive Bayes features (Wang and Manning, 2012).

Features are binary indicators of the word and word-shape n-grams in a text. Each is scaled by its
log-count ratio between good and poor documents, and the model is trained with hinge loss.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.llm.arrays import GOLDEN_RATIO_64, mix, offsets_to_segment_ids
from creditloom.llm.gathering import sum_over_tasks, sample_training_data
from creditloom.llm.linear import (
    SPARSE_ROW_SCHEMA,
    LinearModels,
    SparseRows,
    fit_hinge,
    unpack_examples,
)
from creditloom.llm.texts import (
    CachedBroadcast,
    Spans,
    TextBatch,
    map_texts,
    iter_slices,
)
from creditloom.runtime import materialize

FEATURE_BITS = 18
LONGEST_WORD_GRAM, LONGEST_SHAPE_GRAM = 2, 3

# Smoothing pseudo-count per feature, in documents, split proportionally between the classes.
PRIOR_DOCUMENTS = 20
N_FOLDS = 4

_N_FEATURES = 1 << FEATURE_BITS
_BYTE_CLASSES = np.minimum(np.arange(256), 128).astype(np.uint64)
for _first, _last in ("az", "AZ", "09"):
    _BYTE_CLASSES[ord(_first) : ord(_last) + 1] = ord(_first)


@dataclass(frozen=True)
class QualityClassifier:
    """Log-count ratios, and a linear model whose margin is the log-odds of good quality."""

    ratios: np.ndarray
    model: LinearModels

    def apply(self, texts: TextBatch) -> np.ndarray:
        """Return the probability of good quality for each text in the batch."""
        return _sigmoid(self.model.margins(_features(texts, self.ratios))[:, 0])


def fit_quality_classifier(
    labelled_df: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    max_rows: int = 20_000,
    max_bytes: int = 24_000_000,
) -> QualityClassifier:
    """Train on ``text`` and a label of 1 for good or 0 for poor; other labels are ignored.

    Log-count ratios use all labelled rows. The hinge loss is minimised with four-fold
    cross-validation on a sample of at most ``max_rows`` distinct rows and ``max_bytes`` of text.
    The averaged model is calibrated on the out-of-fold margins. With only one class, every score
    is the smoothed class prior, and with no rows it is 0.5.
    """
    labelled_df = labelled_df.select("text", col(label_col).cast("int").alias("label"))
    labelled_df = materialize(labelled_df.where("label IN (0, 1)"))
    ratios = _compute_log_count_ratios(labelled_df)
    sample_df = sample_training_data(labelled_df, max_rows, max_bytes)
    features_df = map_texts(
        sample_df, lambda texts: _features(texts, ratios).to_arrow(), SPARSE_ROW_SCHEMA
    )
    features, labels = unpack_examples(features_df.toArrow(), ["draw"])

    is_good = labels == 1
    holdout_mask = np.arange(len(is_good))[:, None] % N_FOLDS == np.arange(N_FOLDS)
    signs = np.broadcast_to(np.where(is_good, 1, -1)[:, None], holdout_mask.shape)
    fold_models = fit_hinge(features, signs, cost * ~holdout_mask, _N_FEATURES)
    slope, bias = _fit_platt_scaling(
        fold_models.margins_of_examples(features)[holdout_mask], is_good
    )
    weights = fold_models.weights.mean(axis=0, keepdims=True) * np.float32(slope)
    intercept = fold_models.intercepts.mean(keepdims=True) * slope + bias
    return QualityClassifier(ratios, LinearModels(weights, intercept))


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text is good.

    Null and empty texts have no features and share one score. Identical texts score the same.
    """
    classifier_bc = CachedBroadcast(docs.sparkSession, classifier)
    return map_texts(
        docs.select("doc_id", "text"),
        lambda texts: [classifier_bc.value.apply(texts)],
        "score double",
    )


def indicators(texts: TextBatch) -> SparseRows:
    """Extract the hashed word and word-shape n-grams that occur in each text."""
    words = texts.words()
    hashes = words.hashes()
    row_keys = offsets_to_segment_ids(words.offsets).astype(np.uint32) << FEATURE_BITS
    text_starts = words.offsets[words.offsets < len(hashes)]
    shapes = _compute_word_shapes(words, hashes)
    feature_keys = []
    for tokens, max_order in (hashes, LONGEST_WORD_GRAM), (shapes, LONGEST_SHAPE_GRAM):
        prefix_hashes = np.zeros_like(tokens)
        for _ in range(max_order):
            ngram_hashes = (prefix_hashes + tokens) * GOLDEN_RATIO_64
            feature_keys.append(
                row_keys | (ngram_hashes >> 64 - FEATURE_BITS).astype(np.uint32)
            )
            prefix_hashes = np.roll(ngram_hashes, 1)
            prefix_hashes[text_starts] = 0
    return SparseRows.count(np.concatenate(feature_keys), len(texts), FEATURE_BITS)


def _compute_word_shapes(words: Spans, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape.

    The shape consists of the character classes of its first and last byte, whether it is longer
    than four bytes, and whether it repeats the previous word.
    """
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[words.offsets[words.offsets < len(hashes)]] = False
    first_class = _BYTE_CLASSES[words.data[words.starts]]
    last_class = _BYTE_CLASSES[words.data[words.starts + words.lengths - 1]]
    return mix(
        ((first_class << 8 | last_class) << 1 | (words.lengths > 4)) << 1 | is_repeat
    )


def _features(texts: TextBatch, ratios: np.ndarray) -> SparseRows:
    features = indicators(texts)
    return features.scaled_to_unit_length(ratios.take(features.columns))


def _compute_log_count_ratios(labelled_df: DataFrame) -> np.ndarray:
    def accumulate_counts(
        counts: np.ndarray, batches: Iterable[pa.RecordBatch]
    ) -> None:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                features = indicators(TextBatch.of(batch["text"][row_slice]))
                labels = np.repeat(
                    batch["label"][row_slice].to_numpy(), np.diff(features.offsets)
                )
                np.add.at(counts.ravel(), labels * _N_FEATURES + features.columns, 1.0)

    counts = sum_over_tasks(labelled_df, accumulate_counts, (2, _N_FEATURES))
    totals = counts.sum(axis=1, keepdims=True) + 1
    poor_freq, good_freq = counts / totals + PRIOR_DOCUMENTS / totals.sum()
    return np.log(good_freq / poor_freq).astype(np.float32)


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and bias that map margins to log-odds, using steps that cannot overshoot."""
    n_good, n_poor = is_good.sum(), (~is_good).sum()
    params = np.array([0.0, np.log((n_good + 1) / (n_poor + 1))])
    if n_good and n_poor:
        targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_poor + 2))
        design_matrix = np.column_stack([margins, np.ones(len(margins))])
        bounded_step = 4 * np.linalg.pinv(design_matrix)
        for _ in range(500):
            params += bounded_step @ (targets - _sigmoid(design_matrix @ params))
    return float(params[0]), float(params[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
