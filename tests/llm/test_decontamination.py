"""Test benchmark contamination detection. All benchmark questions are synthetic."""

import pytest

from creditloom.llm import decontamination
from creditloom.llm.decontamination import decontaminate, find_leaks
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import executed_plans, collect_sorted_rows

QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the old mill every morning, while {1} rides {4} {6} around the lake. "
    "If {2} keeps going for the whole summer, how much further does {1} travel than {0}?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Lena", "Tom", 3, 12, "km", "km")
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, "What is 7 times 8?"),
    (3, None),
    (4, ""),
    (5, "12 + 30"),
]

# Maps each passage to its expected verdict, or None if it should not be flagged.
CONTAMINATION_CASES = {
    BENCHMARK_ITEM: "copied",
    BENCHMARK_ITEM.upper(): "copied",
    BENCHMARK_ITEM.title(): "copied",
    BENCHMARK_ITEM.lower().replace(",", " ;\n"): "copied",
    BENCHMARK_ITEM.replace("old mill", "big old mill"): "copied",
    BENCHMARK_ITEM[:62]: "copied",
    BENCHMARK_ITEM[:120]: "copied",
    f"{BENCHMARK_ITEM} " * 300: "copied",
    "what is 9 times 8": "copied",
    QUESTION_TEMPLATE.format(
        "Mary Ann", "Bo", "Mary Ann", "2.5", "nine", "miles", "miles"
    ): ("reparameterised"),
    QUESTION_TEMPLATE.format("Ann", "Bo", "Cy", 4, 5, "miles", "liters"): None,
    QUESTION_TEMPLATE.format("Ann", "Ann", "Ann", 4, 5, "miles", "miles"): None,
    "Tom walks 3 km to the old mill and goes home.": None,
    f" {generate_text(1, 40)} ".join(
        [BENCHMARK_ITEM[:30], BENCHMARK_ITEM[84:124]]
    ): None,
    "12 + 30": None,
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_documents_df(spark, BENCHMARK_ITEMS).withColumnRenamed(
        "doc_id", "item_id"
    )


@pytest.mark.parametrize("limit", [2**26, 0], ids=["broadcast", "shuffled"])
def test_find_leaks_returns_expected_verdicts_without_python_udfs(
    spark, benchmark, monkeypatch, limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", limit)
    texts = [
        f"{generate_text(n, 50)}. {passage} {generate_text(n, 9)}"
        for n, passage in enumerate(CONTAMINATION_CASES)
    ]
    with executed_plans(spark) as plans:
        leaks = find_leaks(
            make_documents_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]), benchmark
        ).collect()
    expected = [
        (n, verdict)
        for n, verdict in enumerate(CONTAMINATION_CASES.values())
        if verdict
    ]
    assert sorted((leak.doc_id, leak.verdict) for leak in leaks) == expected
    assert not any(
        operator in plan
        for plan in plans
        for operator in ("Python", "InArrow", "NestedLoop")
    )


def test_variants_in_one_document_are_checked_independently(spark, benchmark):
    variants = [
        QUESTION_TEMPLATE.format(a, b, a, 1, 2, "m", "m")
        for a, b in (("Al", "Bo"), ("Cy", "Di"))
    ]
    (leak,) = find_leaks(
        make_documents_df(spark, [(0, " ".join(variants))]), benchmark
    ).collect()
    assert (leak.verdict, leak.consistency) == ("reparameterised", 1)
    assert leak.matched_tokens == leak.item_tokens


def collect_leaks(spark, items, passages):
    benchmark_df = make_documents_df(spark, enumerate(items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    texts = [
        f"{generate_text(n, 20)}. {passage} {generate_text(n, 9)}"
        for n, passage in enumerate(passages)
    ]
    return sorted(
        find_leaks(make_documents_df(spark, enumerate(texts)), benchmark_df).collect()
    )


@pytest.mark.parametrize("limit", [2**26, 0], ids=["broadcast", "shuffled"])
def test_mostly_numeric_items_are_matched_in_full(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", limit)
    items = [
        "Find the median of 12, 15, 18, 22, 25, 31, 40, 44, 52, 60",
        "2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31: what comes next?",
        "add 1 2 3 4 5 6 to 7 8 9 10 11 12 and 13 14 15 16 17 18",
        f"sort these values: {list(range(200))}",
    ]
    reparameterised_item = "Find the median of 1, 2, 3, 4, 5, 6, 7, 8, 9, 10"
    clean_passages = [
        str(list(range(500))),
        f"Find the median of 12, 15 {generate_text(1, 30)} {items[0][19:]}",
    ]
    leaks = collect_leaks(spark, items, [*items, reparameterised_item, *clean_passages])
    expected = [
        *((n, n, "copied") for n in range(len(items))),
        (len(items), 0, "reparameterised"),
    ]
    assert [(leak.doc_id, leak.item_id, leak.verdict) for leak in leaks] == expected
    assert all(leak.matched_tokens == leak.item_tokens for leak in leaks)


def test_repeated_template_does_not_cause_slot_conflicts(spark):
    template = "{} has {} apples. " * 3 + "How many apples do they have in all?"
    item = template.format("Tom", 3, "Ann", 5, "Bob", 7)
    passages = [
        item,
        template.format("Eve", 2, "Max", 4, "Ida", 6),
        template.format("Ann", 5, "Bob", 7, "Tom", 3),
        item.replace("5 apples", "5 red apples"),
        template.format("Eve", 2, "Eve", 4, "Eve", 6),
    ]
    leaks = collect_leaks(spark, [item], passages)
    assert [(leak.doc_id, leak.changed_slots, leak.verdict) for leak in leaks] == [
        (0, 0, "copied"),
        (1, 6, "reparameterised"),
        (2, 6, "reparameterised"),
        (3, 0, "copied"),
    ]
    assert {
        (leak.matched_tokens, leak.n_slots, leak.consistency) for leak in leaks
    } == {(20, 6, 1)}


def test_drops_contaminated_rows_regardless_of_id_or_length(spark, benchmark):
    contaminated_rows = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, f"{generate_text(2, 60_000)} {BENCHMARK_ITEM}"),
    ]
    clean_df = decontaminate(
        make_documents_df(spark, contaminated_rows + EDGE_CASE_ROWS), benchmark
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )


def test_empty_corpus_or_benchmark_returns_no_leaks(spark, benchmark):
    assert (
        collect_sorted_rows(find_leaks(make_documents_df(spark, []), benchmark)) == []
    )
    assert (
        collect_sorted_rows(
            find_leaks(
                make_documents_df(spark, [(1, BENCHMARK_ITEM)]), benchmark.limit(0)
            )
        )
        == []
    )
