"""Test piecewise fingerprints and their similarity scores."""

from statistics import fmean

from hypothesis import given
from hypothesis import strategies as st

from creditloom.llm.fingerprints import (
    compare_texts,
    edit_distance,
    fingerprint_documents,
    compute_fingerprints,
    fingerprint_similarity,
    compute_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_text_batch,
    make_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows


def compute_text_similarity(left, right):
    return compute_similarity(*compute_fingerprints(make_text_batch([left, right])))


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    current_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        previous_row, current_row = current_row, [i]
        for j, b in enumerate(right):
            current_row.append(
                previous_row[j]
                if a == b
                else 1 + min(previous_row[j + 1], current_row[-1])
            )
    assert edit_distance(left, right) == current_row[-1]


@given(st.lists(st.text(max_size=300), max_size=5))
def test_fingerprint_is_independent_of_other_texts_in_batch(texts):
    assert compute_fingerprints(make_text_batch(texts)) == [
        compute_fingerprints(make_text_batch([text]))[0] for text in texts
    ]


def test_similarity_decreases_with_replaced_fraction():
    def mean_similarity(fraction):
        pairs = [
            (generate_text(seed, 400), generate_text(seed + 100, 400))
            for seed in range(30)
        ]
        n_replaced = round(2700 * fraction)
        return fmean(
            compute_text_similarity(
                original, replacement[:n_replaced] + original[n_replaced:]
            )
            for original, replacement in pairs
        )

    assert mean_similarity(0) == 1 > mean_similarity(0.02) > 0.9
    assert 0.4 < mean_similarity(0.5) < 0.7
    assert mean_similarity(2) == 0


def test_similarity_tolerates_insertions_and_adjacent_block_sizes():
    text = generate_text(1, 800)
    longer_text = text + generate_text(2, 800)
    assert compute_text_similarity(text, "new " + text) > 0.9
    assert (
        len(
            {
                fingerprint.split(":")[0]
                for fingerprint in compute_fingerprints(
                    make_text_batch([text, longer_text])
                )
            }
        )
        == 2
    )
    assert (
        compute_text_similarity(text, longer_text)
        == compute_text_similarity(longer_text, text)
        > 0.5
    )
    assert compute_text_similarity(text, text + generate_text(2, 20_000)) == 0


def test_suffix_changes_fingerprint_of_long_or_repetitive_text():
    for text in (generate_text(3, 50_000), "again and " * 20_000):
        assert (
            len(
                set(
                    compute_fingerprints(
                        make_text_batch([text + " one end", text + " two end"])
                    )
                )
            )
            == 2
        )


def test_replacing_text_after_repetitive_prefix_lowers_similarity():
    for seed in range(40):
        prefix = f"{generate_text(seed, 3)}\n" * 150
        original, replacement = (
            generate_text(seed + seed_offset, 1000)[: len(prefix)]
            for seed_offset in (100, 200)
        )
        assert compute_text_similarity(prefix + original, prefix + replacement) < 0.98
        assert compute_text_similarity(prefix + prefix, prefix + replacement) < 0.7


def test_compare_texts_scores_other_columns_in_same_row(spark):
    text = generate_text(1, 300)
    unrelated_text = generate_text(2, 300)
    input_rows = [
        (0, text, f"{text} more"),
        (1, text, unrelated_text),
        (2, None, ""),
        (3, text, None),
    ]
    compared_df = compare_texts(
        make_documents_df(spark, input_rows, "draft string"), ["draft"]
    )
    scores = [
        score
        for _, score in collect_sorted_rows(compared_df.select("doc_id", "near_draft"))
    ]
    assert 0.9 < scores[0] < 1 and scores[1:] == [0, 1, 0]


def test_handles_edge_case_rows_and_null_fingerprints(spark):
    expected = zip(
        (doc_id for doc_id, _ in EDGE_CASE_ROWS),
        compute_fingerprints(make_text_batch(text for _, text in EDGE_CASE_ROWS)),
    )
    actual = collect_sorted_rows(
        fingerprint_documents(make_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert dict(actual)[901] == dict(actual)[902] == "3::"
    assert (
        collect_sorted_rows(fingerprint_documents(make_documents_df(spark, []))) == []
    )
    pairs_df = spark.createDataFrame(
        [("3::", None), ("3::", "3:a:b"), ("3::", "3::")], ["a", "b"]
    )
    assert collect_sorted_rows(pairs_df.select(fingerprint_similarity("a", "b"))) == [
        (None,),
        (0,),
        (1,),
    ]
