"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits, and each bit is predicted by a binary classifier on
byte n-grams. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) selects the nearest
codeword, which tolerates a few bit errors. A text is ambiguous if the runner-up is nearly as close.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, posexplode, struct

from creditloom.llm.arrays import as_binary
from creditloom.llm.gathering import sample_training_data
from creditloom.llm.linear import (
    SPARSE_ROW_SCHEMA,
    LinearModels,
    SparseRows,
    fit_hinge,
    unpack_examples,
)
from creditloom.llm.texts import CachedBroadcast, TextBatch, map_texts

UNDETERMINED = "und"
FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 4

# A text is ambiguous if the ratio of its two smallest codeword distances exceeds this value.
AMBIGUITY_RATIO = 0.95

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 5
_SCORE_SHARPNESS = 4
_SPACE = ord(" ")
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], "u4"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """An ECOC model: language codewords, per-bit classifiers and per-language decoding weights."""

    languages: list[str]
    codewords: np.ndarray
    bits: LinearModels
    trust: np.ndarray

    def apply(self, texts: TextBatch) -> list[np.ndarray]:
        """Predict the language, score and ambiguity flag for each text in a batch."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        ambiguous = np.zeros(len(texts), bool)
        if self.languages:
            valid_indices = np.flatnonzero(
                pc.match_substring_regex(_as_strings(texts), r"\pL")
            )
            margins = self.bits.margins(_features(texts))[valid_indices]
            nearest, scores[valid_indices], ambiguous[valid_indices] = self.decode(
                margins
            )
            predictions[valid_indices] = np.array(self.languages, object)[nearest]
        return [predictions, scores, ambiguous]

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest codeword index, score and ambiguity flag for each row of margins.

        The distance is the sum of per-bit exponential losses, weighted by ``trust``.
        """
        positive_bits = self.codewords > 0
        losses = np.exp(-margins) @ (self.trust * positive_bits).T
        losses += np.exp(margins) @ (self.trust * ~positive_bits).T
        loss_ratios = losses.min(axis=1, keepdims=True) / losses
        scores = 1 / (loss_ratios**_SCORE_SHARPNESS).sum(axis=1)
        return (
            losses.argmin(axis=1),
            scores,
            (loss_ratios > AMBIGUITY_RATIO).sum(axis=1) > 1,
        )


def fit_language_identifier(
    docs: DataFrame,
    label_col: str = "lang",
    max_rows: int = 4_000,
    max_bytes: int = 5_000_000,
) -> LanguageIdentifier:
    """Fit a language identifier on labelled rows whose text contains at least one letter.

    The classifiers are trained on a language-balanced sample of at most ``max_rows`` distinct
    rows and ``max_bytes`` of text. The sample is augmented with a short excerpt of each text so
    that inputs of only a few words also get confident margins.
    """
    labelled_df = docs.select("text", col(label_col).cast("string").alias("label"))
    labelled_df = labelled_df.where(
        col("label").isNotNull() & col("text").rlike(r"\p{L}")
    )
    sample_df = sample_training_data(labelled_df, max_rows, max_bytes, balanced=True)
    excerpt = expr("substring(text, length(text) DIV 2, 12 + pmod(draw, 60))")
    augmented_df = sample_df.select(
        "draw", "label", posexplode(array("text", excerpt)).alias("view", "text")
    )
    features_df = map_texts(
        augmented_df, lambda texts: _features(texts).to_arrow(), SPARSE_ROW_SCHEMA
    )
    examples, labels = unpack_examples(features_df.toArrow(), ["draw", "view"])

    languages, label_indices = np.unique(labels, return_inverse=True)
    codewords = design_codewords(len(languages))
    targets = codewords[label_indices]
    classifiers = fit_hinge(
        examples, targets, np.ones(targets.shape), 1 << FEATURE_BITS, max_epochs=6
    )
    correct_counts = np.ones(codewords.shape)
    np.add.at(
        correct_counts,
        label_indices,
        classifiers.margins_of_examples(examples) * targets > 0,
    )
    bit_weights = correct_counts / correct_counts.sum(axis=1, keepdims=True)
    return LanguageIdentifier(languages.tolist(), codewords, classifiers, bit_weights)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` for every row.

    Null texts and texts without letters are labelled ``und`` with score 0 and are not ambiguous.
    The same applies to all texts if the model has no languages. Ties are flagged as ambiguous and
    broken alphabetically. Null and duplicate ids are passed through.
    """
    return _predict(identifier, docs.select("doc_id", "text"))


def filter_identified_documents(
    docs: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Drop rows whose language is undetermined or ambiguous, preserving all columns."""
    predictions_df = _predict(identifier, docs.select(struct("*").alias("row"), "text"))
    is_identified = (col("lang_pred") != UNDETERMINED) & ~col("ambiguous")
    return predictions_df.where(is_identified).select("row.*")


def _predict(identifier: LanguageIdentifier, df: DataFrame) -> DataFrame:
    broadcast_model = CachedBroadcast(df.sparkSession, identifier)
    return map_texts(
        df, lambda texts: broadcast_model.value.apply(texts), _PREDICTION_SCHEMA
    )


def design_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix with one row per language and a large Hamming distance between rows.

    Small language sets use an exhaustive code with every binary split. Larger sets use the best
    of 200 random codes, each with 10 log2(n) balanced splits.
    """
    if n_languages < 2:
        return np.ones((n_languages, 1))
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 1 << n_languages - 1)
        return 2.0 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    rng = np.random.default_rng(0)
    balanced_splits = np.tile(np.resize([1.0, -1.0], (n_languages, 1)), n_bits)
    codes = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    pairs = np.triu_indices(n_languages, 1)
    return min(codes, key=lambda code: (code @ code.T)[pairs].max())


def _as_strings(texts: TextBatch) -> pa.Array:
    return as_binary(texts.data, texts.offsets).view(pa.large_string())


def _features(texts: TextBatch) -> SparseRows:
    """Compute square-root-scaled, L2-normalised counts of hashed byte n-grams.

    Text is lowercased first, and runs of ASCII non-letters are collapsed to a single space.
    """
    texts = TextBatch.of(pc.utf8_lower(_as_strings(texts)))
    symbols = _LETTERS_ONLY.take(texts.data)
    follows_letter = np.roll(symbols != _SPACE, 1)
    follows_letter[texts.offsets[texts.offsets < len(symbols)]] = False
    keep_indices = np.flatnonzero(follows_letter | (symbols != _SPACE))
    symbols = symbols[keep_indices]
    offsets = np.searchsorted(keep_indices, texts.offsets)

    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets)
    )
    ngrams, packed_indices = symbols, []
    for _ in range(MAX_NGRAM_LENGTH - 1):
        prefixes = np.roll(ngrams, 1)
        prefixes[offsets[offsets < len(symbols)]] = _SPACE
        ngrams = prefixes << 8 | symbols
        packed_indices.append(
            row_bits | ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
        )
    counts = SparseRows.count(np.concatenate(packed_indices), len(texts), FEATURE_BITS)
    return counts.scaled_to_unit_length(np.sqrt(counts.values))
