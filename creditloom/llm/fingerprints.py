"""Text fingerprinting and similarity scoring with context-triggered piecewise hashing.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing"
(2006). A chunk ends wherever the rolling hash of the last seven bytes falls below a threshold, so
an edit only affects the chunks it overlaps. Each chunk contributes one signature character. The
fingerprint format is ``block size:signature:signature at twice the block size``.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from creditloom.llm.texts import TextBatch, iter_slices

WINDOW_BYTES = 7
MIN_BLOCK_SIZE = 3
MIN_CHUNKS = 32

# Without a common substring of this length, any similarity between signatures is coincidental.
MIN_COMMON_SUBSTRING_LENGTH = 6

_BASE64_ALPHABET = np.frombuffer(
    f"{string.ascii_letters}{string.digits}+/".encode(), np.uint8
)
_BASE = np.uint32(0x01000193)
_SCRAMBLER = np.uint32(0x9E3779B1)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, including null and duplicate ids."""
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def compare_texts(docs: DataFrame, other_cols: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with its other text columns, treating null as empty.

    Drops the text columns and adds ``fingerprint`` plus, for each other column,
    ``<name>_fingerprint`` and the similarity score ``near_<name>``. Existing columns with these
    names are overwritten.
    """
    fingerprints = {f"{name}_fingerprint": fingerprint(name) for name in other_cols}
    scores = {
        f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
        for name in other_cols
    }
    fingerprinted_df = docs.withColumns(
        {"fingerprint": fingerprint("text"), **fingerprints}
    )
    return fingerprinted_df.drop("text", *other_cols).withColumns(scores)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint the full text, regardless of length. Null and empty texts return ``3::``."""

    def compute(column: pa.Array) -> pa.Array:
        fingerprints = [
            fp
            for rows in iter_slices(column)
            for fp in compute_fingerprints(TextBatch.of(column[rows]))
        ]
        return pa.array(fingerprints, pa.string())

    return arrow_udf(compute, "string")(text)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score the similarity of two fingerprints from 0 to 1: 1 if equal, null if either is null.

    The score is one minus the normalised edit distance between their signatures at a shared
    block size, or 0 if they share no block size.
    """

    def compute(left_values: pa.Array, right_values: pa.Array) -> pa.Array:
        pairs = zip(left_values.to_pylist(), right_values.to_pylist())
        return pa.array(
            [compute_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return arrow_udf(compute, "double")(left, right)


def compute_fingerprints(texts: TextBatch) -> list[str]:
    """Compute the fingerprint of each text in a batch."""
    hashes = _compute_rolling_hashes(texts)
    return [
        _build_fingerprint(hashes[start:end])
        for start, end in pairwise(texts.offsets.tolist())
    ]


def _compute_rolling_hashes(texts: TextBatch) -> np.ndarray:
    """Hash the window ending at each byte, without crossing text boundaries."""
    values = texts.data + np.uint32(1)
    text_starts = texts.offsets[texts.offsets < len(values)]
    hashes = values.copy()
    for _ in range(WINDOW_BYTES - 1):
        np.add(hashes[:-1] * _BASE, values[1:], out=hashes[1:])
        hashes[text_starts] = values[text_starts]
    for _ in range(2):
        hashes ^= hashes >> 15
        hashes *= _SCRAMBLER
    return hashes


def _build_fingerprint(hashes: np.ndarray) -> str:
    if len(hashes) == 0:
        return f"{MIN_BLOCK_SIZE}::"
    block_size = MIN_BLOCK_SIZE
    while block_size * 2 * MIN_CHUNKS < len(hashes):
        block_size *= 2
    coarse = _find_chunk_starts(hashes, 2 * block_size)
    fine = _find_chunk_starts(hashes, block_size)
    while len(fine) < MIN_CHUNKS and block_size > MIN_BLOCK_SIZE:
        block_size //= 2
        coarse = fine
        fine = _find_chunk_starts(hashes, block_size)
    return f"{block_size}:{_build_signature(hashes, fine, block_size)}:{_build_signature(hashes, coarse, 2 * block_size)}"


def _find_chunk_starts(hashes: np.ndarray, block_size: int) -> np.ndarray:
    is_chunk_start = np.empty(len(hashes), bool)
    is_chunk_start[0] = True
    np.less(hashes[:-1], (1 << 32) // block_size, out=is_chunk_start[1:])
    return is_chunk_start.nonzero()[0]


def _build_signature(hashes: np.ndarray, starts: np.ndarray, block_size: int) -> str:
    """Encode each chunk as one character. The length is not capped, even for repetitive text."""
    sums = np.add.reduceat(hashes, starts, dtype=np.uint32)
    return _BASE64_ALPHABET[(sums ^ block_size) * _SCRAMBLER >> 26].tobytes().decode()


def compute_similarity(left: str, right: str) -> float:
    """Compute the similarity of two fingerprints, from 0 to 1."""
    if left == right:
        return 1.0
    left_sigs = _parse_fingerprint(left)
    right_sigs = _parse_fingerprint(right)
    shared_sizes = left_sigs.keys() & right_sigs.keys()
    return max(
        (
            _compute_signature_similarity(left_sigs[size], right_sigs[size])
            for size in shared_sizes
        ),
        default=0.0,
    )


def _parse_fingerprint(fingerprint_text: str) -> dict[int, str]:
    block_size, fine, coarse = fingerprint_text.split(":")
    return {int(block_size): fine, 2 * int(block_size): coarse}


def _compute_signature_similarity(left: str, right: str) -> float:
    ngram_length = min(MIN_COMMON_SUBSTRING_LENGTH, 2 + min(len(left), len(right)) // 8)
    if _get_char_ngrams(left, ngram_length).isdisjoint(
        _get_char_ngrams(right, ngram_length)
    ):
        return 0.0
    return 1 - edit_distance(left, right) / (len(left) + len(right))


def _get_char_ngrams(signature: str, length: int) -> set[str]:
    return {
        signature[start : start + length]
        for start in range(len(signature) - length + 1)
    }


def _strip_common_prefix(left: str, right: str) -> tuple[str, str]:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    prefix_length = next(mismatches, min(len(left), len(right)))
    return left[prefix_length:], right[prefix_length:]


def edit_distance(left: str, right: str) -> int:
    """Compute the insertion/deletion edit distance using a bit-parallel LCS algorithm."""
    # Common prefixes and suffixes need no edits and dominate the long signatures of repetitive text.
    left, right = _strip_common_prefix(left, right)
    left, right = sorted(_strip_common_prefix(left[::-1], right[::-1]), key=len)
    char_masks: defaultdict[str, int] = defaultdict(int)
    for i, char in enumerate(left):
        char_masks[char] |= 1 << i
    unmatched = full_mask = (1 << len(left)) - 1
    for char in right:
        matches = unmatched & char_masks[char]
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(right) - len(left) + 2 * unmatched.bit_count()
