"""Test the array helpers shared by all tasks."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm.arrays import HashTable, mix
from creditloom.llm.gathering import FrequencyTable, sample_training_data
from creditloom.llm.texts import SLICE_ROWS, iter_slices
from tests.llm.corpus import make_text_batch, generate_text
from tests.support import collect_sorted_rows


@given(
    st.lists(st.none() | st.text("aAbé\x00 \t\n\x0b\x1c\xa0", max_size=40), max_size=6)
)
def test_word_spans_and_hashes_match_regex_tokenization(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        for text in texts
    ]
    spans = make_text_batch(texts).lower_ascii().words()
    actual = [
        spans.data[start : start + length].tobytes()
        for start, length in zip(spans.starts, spans.lengths)
    ]
    assert actual == [word for text in expected for word in text]
    assert list(np.diff(spans.offsets)) == list(map(len, expected))
    assert (
        len(set(zip(actual, spans.hashes())))
        == len(set(actual))
        == len(set(spans.hashes()))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert len(set(make_text_batch(variants).words().hashes())) == 41


def test_hash_table_returns_stored_values_and_zero_for_missing_keys():
    keys = mix(np.arange(5000, dtype=np.uint64))
    for n in (0, 1, 2047, 4000):
        values = HashTable(keys[:n], np.arange(1, n + 1)).get(keys)
        assert list(values) == [*range(1, n + 1), *[0] * (5000 - n)]


def test_slices_cover_all_rows_within_size_limit():
    column = pa.array([None, "", "x" * 2_000_000, *["ab"] * 9000])
    slices = list(iter_slices(column))
    assert [
        row for row_slice in slices for row in range(row_slice.start, row_slice.stop)
    ] == list(range(9003))
    assert max(row_slice.stop - row_slice.start for row_slice in slices) <= SLICE_ROWS


def test_most_frequent_never_exceeds_limit(spark):
    counts = FrequencyTable(
        spark.createDataFrame(enumerate([9, 5, 5, 5, 1]), "key long, count long")
    )
    assert (counts.n_keys, counts.total) == (5, 25)
    assert [len(counts.most_frequent(limit)) for limit in (3, 4, 9)] == [1, 4, 5]


def test_balanced_sample_is_bounded_deduplicated_and_keeps_rare_labels(spark):
    labelled_rows = [(n, generate_text(n % 300, 5), "common") for n in range(900)] + [
        (0, "one", "rare")
    ]
    labelled_df = spark.createDataFrame(
        labelled_rows, "doc_id long, text string, label string"
    )
    sample = collect_sorted_rows(
        sample_training_data(labelled_df, 20, 10_000, balanced=True).select(
            "label", "text"
        )
    )
    assert len(set(sample)) == len(sample) == 20
    assert ("rare", "one") in sample
