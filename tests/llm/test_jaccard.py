"""Test the similarity join and connected components against brute-force references."""

import random
import re
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import jaccard
from creditloom.llm.arrays import HashTable
from creditloom.llm.components import connected_components
from creditloom.llm.shingles import ShingleSets, compute_signatures
from creditloom.llm.skip_join import SkipJoin
from creditloom.operators import keys
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_text_batch,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import collect_sorted_rows

THRESHOLDS = st.sampled_from([Fraction(n, 10) for n in (3, 5, 8, 9, 10)])


def reference_shingles(text, width):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_neighbors(sets, threshold):
    adjacency = {node: set() for node in range(len(sets))}
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (len(left) + len(right) - overlap):
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


def find_connected_component(adjacency, start):
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = set().union(*(adjacency[node] for node in frontier)) - visited
    return visited


def generate_mutated_texts(seed, n_texts, n_words):
    """Generate texts that each differ from an earlier text by a few words."""
    rng = random.Random(seed)
    texts = [words(seed, n_words)]
    while len(texts) < n_texts:
        text = list(rng.choice(texts))
        position = rng.randint(0, len(text))
        text[position : position + rng.randint(0, 2)] = words(
            rng.getrandbits(30), rng.randint(0, 2)
        )
        texts.append(text)
    return [" ".join(text) for text in texts]


@settings(max_examples=120, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 70), THRESHOLDS)
def test_skip_join_and_signatures_find_all_similar_pairs(seed, n_words, threshold):
    texts = [
        text
        for text in generate_mutated_texts(seed, 25, n_words)
        + generate_mutated_texts(seed + 1, 5, 9)
        if text
    ]
    expected = reference_neighbors(
        [reference_shingles(text, 1) for text in texts], threshold
    )
    sets = ShingleSets.of_shingles(make_text_batch(texts), 1)
    results = list(SkipJoin(sets, threshold).answers())
    assert sorted(
        (node, root, set(neighbors)) for root, node, neighbors in results
    ) == [
        (node, min(find_connected_component(expected, node)), neighbors)
        for node, neighbors in expected.items()
        if neighbors
    ]
    common_shingles = np.unique(sets.values)[::2].copy()
    signatures = compute_signatures(
        sets,
        threshold,
        HashTable(common_shingles, np.ones(len(common_shingles), np.uint8)),
    )
    signature_sets = [
        set(signatures.values[start:end]) for start, end in pairwise(signatures.offsets)
    ]
    assert all(
        signature_sets[a] & signature_sets[b]
        for a, neighbors in expected.items()
        for b in neighbors
    )


def test_skip_join_reuses_results_of_similar_sets_without_probing(monkeypatch):
    join = SkipJoin(
        ShingleSets.of_shingles(make_text_batch(generate_mutated_texts(1, 50, 300)), 3),
        Fraction(9, 10),
    )
    probes, original_candidates = [], join.candidates
    monkeypatch.setattr(
        join,
        "candidates",
        lambda set_id: probes.append(set_id) or original_candidates(set_id),
    )
    assert len(list(join.answers())) == 50 and probes == [0]


@pytest.mark.parametrize(
    ("width", "similarity", "block"), [(3, "0.9", 1500), (5, "0.8", 20)]
)
def test_clusters_match_all_pairs_reference(
    spark, many_tasks, monkeypatch, width, similarity, block
):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    boundary_texts = [
        generate_text(7, 9 + width),
        generate_text(7, 8 + width),
        generate_text(7, 7 + width),
    ]
    boilerplate = [
        f"{generate_text(8, 60)} {generate_text(seed, 40)}" for seed in range(20, 50)
    ]
    texts = [
        *generate_mutated_texts(1, 90, 70),
        *generate_mutated_texts(2, 20, 8),
        *boundary_texts,
        *boilerplate,
    ]
    texts += [texts[5]] * 60 + [
        texts[6].upper(),
        "one two",
        "ONE\ttwo",
        "one two three",
    ]
    random.Random(0).shuffle(texts)
    input_rows = [*enumerate(texts, -5), *EDGE_CASE_ROWS]

    sets = [reference_shingles(text, width) for _, text in input_rows]
    adjacency = reference_neighbors(sets, Fraction(similarity))
    expected = [
        (
            doc_id,
            len(sets[n]),
            min(input_rows[m][0] for m in find_connected_component(adjacency, n)),
            len(neighbors),
        )
        for (n, neighbors), (doc_id, _) in zip(adjacency.items(), input_rows)
    ]
    clusters_df = jaccard.cluster_near_duplicates(
        make_documents_df(spark, input_rows), width, float(similarity)
    )
    assert sorted(collect_sorted_rows(clusters_df), key=str) == sorted(
        expected, key=str
    )


def test_keeps_one_row_per_cluster_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(keys, "HOTTEST_KEYS", 2)
    docs_df = make_documents_df(
        spark, [*enumerate(generate_mutated_texts(1, 9, 300)), *EDGE_CASE_ROWS]
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        None,
        0,
        901,
        902,
        903,
        904,
        905,
        907,
    ]


def generate_near_duplicates(seed, n_texts):
    """Generate near duplicates of one text by inserting a unique word into each copy."""
    base = words(seed, 150)
    return [
        " ".join([*base[: n % 150], f"own{n}", *base[n % 150 :]])
        for n in range(n_texts)
    ]


def test_pruning_core_tiles_preserves_clusters(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 8)
    truncated_texts = [generate_text(1, n_words) for n_words in (125, 104, 86, 60)]
    boilerplate = [
        f"{generate_text(1, 150)} {generate_text(seed, 60)}" for seed in range(20, 70)
    ]
    texts = [
        *generate_near_duplicates(1, 120),
        *generate_mutated_texts(1, 60, 150),
        *generate_mutated_texts(2, 90, 40),
        *truncated_texts,
        *boilerplate,
    ]
    random.Random(0).shuffle(texts)
    adjacency = reference_neighbors(
        [reference_shingles(text, 5) for text in texts], Fraction("0.8")
    )
    deduplicated_df = jaccard.drop_near_duplicates(
        make_documents_df(spark, enumerate(texts))
    )
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == sorted(
        {min(find_connected_component(adjacency, n)) for n in adjacency}
    )


def test_shuffle_replication_is_bounded_for_large_cluster(spark, monkeypatch):
    original_tiles = jaccard._tiles
    replication_dfs = []

    def tiles_spy(*args):
        replication_dfs.append(
            original_tiles(*args)
            .groupBy("cell", "doc_id")
            .count()
            .groupBy()
            .max("count")
        )
        return original_tiles(*args)

    monkeypatch.setattr(jaccard, "BLOCK_SETS", 20)
    monkeypatch.setattr(jaccard, "_tiles", tiles_spy)
    deduplicated_df = jaccard.drop_near_duplicates(
        make_documents_df(spark, enumerate(generate_near_duplicates(1, 1_000)))
    )
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [0]
    assert (
        max(df.first()[0] or 0 for df in replication_dfs) < jaccard.SKEWED_CELL_BLOCKS
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert (
        collect_sorted_rows(jaccard.drop_near_duplicates(make_documents_df(spark, [])))
        == []
    )


def test_connected_components_handles_long_paths_and_high_degree_nodes(spark):
    path = random.Random(0).sample(range(30), 30)
    edges = [*pairwise(path), *((150, n) for n in range(100, 160)), (7000, 7000)]
    expected = [(n, 0) for n in range(1, 30)] + [(n, 100) for n in range(101, 160)]
    assert (
        collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, "a long, b long"))
        )
        == expected
    )
