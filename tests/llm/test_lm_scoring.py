"""Tests for the language model: exact counts, normalization, gradients, and held-out gain."""

import math
import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm import lm_scoring, maxent
from creditloom.llm.arrays import GOLDEN_RATIO_64, as_binary, mix
from creditloom.llm.lm_scoring import LanguageModel, encoded_corpus, choose_hash_bits
from creditloom.llm.lm_vocabulary import Vocabulary
from creditloom.llm.maxent import MaxEnt
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, words
from tests.support import collect_sorted_rows

VOCABULARY = sorted(set(words(0, 200)))
N_SLOTS = 4096


def generate_markov_words(seed, n=200):
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng, state, tokens = random.Random(seed), seed, []
    for _ in range(n):
        state = (7 * state + rng.randrange(3)) % len(VOCABULARY)
        tokens.append(VOCABULARY[state])
    return tokens


def reference_tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), "end"]


TRAINING_ROWS = [
    *((seed, " ".join(generate_markov_words(seed))) for seed in range(300)),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_documents_df(spark, TRAINING_ROWS))


def test_counts_and_base_scores_are_exact_regardless_of_broadcast_limit(spark, model):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in reference_tokenize(text)
    )
    input_rows = [*EDGE_CASE_ROWS, (1, "KAKI never-seen É é")]
    total = counts.total()
    join_rows, broadcast_rows = (
        collect_sorted_rows(model.score(make_documents_df(spark, input_rows), n))
        for n in (10, 10**6)
    )
    assert len(join_rows) == len(input_rows)
    for join_row, broadcast_row in zip(join_rows, broadcast_rows):
        tokens = reference_tokenize(dict(input_rows)[join_row[0]])
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert join_row[1:5] == (len(tokens), n_known, total, pytest.approx(base_score))
        assert join_row == pytest.approx(broadcast_row) and join_row[5] < 0


def test_context_improves_score_on_held_out_text_but_not_shuffled_text(spark, model):
    held_out_words = generate_markov_words(1000)
    shuffled_words = random.Random(0).sample(held_out_words, len(held_out_words))
    docs_df = make_documents_df(
        spark, [(0, " ".join(held_out_words)), (1, " ".join(shuffled_words))]
    )
    held_out_row, shuffled_row = model.score(docs_df).orderBy("doc_id").collect()
    assert held_out_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < held_out_row.base_score < 2 * held_out_row.score


def test_learns_bigrams_of_rare_words_in_large_vocabulary(spark):
    frequent_text = " ".join(f"w{n}" for n in range(5000))
    texts = [frequent_text] * 30 + ["zza zzb", "zzc zzd"] * 20
    model = LanguageModel.fit(make_documents_df(spark, enumerate(texts)))
    docs_df = make_documents_df(spark, enumerate(["zza zzb", "zza zzd", "zzc zzb"]))
    seen_score, *swapped_scores = (
        row.score for row in model.score(docs_df).orderBy("doc_id").collect()
    )
    assert seen_score > max(swapped_scores) + 0.5


def test_fit_does_not_collect_full_vocabulary_or_multiple_levels_at_once(
    spark, model, monkeypatch
):
    docs_df = make_documents_df(spark, TRAINING_ROWS)
    collected_tables = []
    original_to_arrow = type(docs_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    with monkeypatch.context() as patch:
        patch.setattr(type(docs_df), "toArrow", spy_to_arrow)
        for module in "lm_scoring", "lm_vocabulary":
            # NOTE: This patch target needs to match the renamed constant, BROADCAST_TOKENS.
            patch.setattr(f"creditloom.llm.{module}.BROADCAST_TOKENS", 20)
        join_model = LanguageModel.fit(docs_df)
    assert (
        max(len(table) for table in collected_tables if "token" in table.column_names)
        <= 20
    )
    assert len(model.maxent.weights) > 1
    assert (
        max(table.nbytes for table in collected_tables)
        < 1.1 * model.maxent.weights[0].nbytes
    )
    np.testing.assert_array_equal(join_model.maxent.masses, model.maxent.masses)
    np.testing.assert_allclose(
        join_model.maxent.weights, model.maxent.weights, atol=1e-4
    )


def test_scoring_cleans_up_encoded_parquet_files(spark, model):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    assert model.score(make_documents_df(spark, TRAINING_ROWS)).count() == len(
        TRAINING_ROWS
    )
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_corpus_is_encoded_once_and_fit_uses_only_training_rows(
    spark, model, monkeypatch
):
    held_out_text = " ".join([*generate_markov_words(1000), "never-seen"])
    docs_df = make_documents_df(spark, [*TRAINING_ROWS, (1, held_out_text)])
    original_encode = Vocabulary.encode
    encoded_rows = []
    expected_rows = collect_sorted_rows(model.score(docs_df))

    def spy_encode(vocabulary, texts, *args):
        encoded_rows.extend(texts.collect())
        return original_encode(vocabulary, texts, *args)

    monkeypatch.setattr(Vocabulary, "encode", spy_encode)
    with encoded_corpus(
        docs_df, is_training=~docs_df.text.eqNullSafe(held_out_text)
    ) as corpus:
        scored_df = LanguageModel.fit(corpus).score(corpus)
        with pytest.raises(ValueError, match="another vocabulary"):
            model.score(corpus)
    assert Counter(encoded_rows) == Counter(docs_df.collect())
    for actual, expected in zip(
        collect_sorted_rows(scored_df), expected_rows, strict=True
    ):
        assert actual[0] == expected[0] and actual[1:] == pytest.approx(
            expected[1:], rel=1e-9
        )


def test_hash_bits_increase_with_corpus_size():
    hash_bits = [choose_hash_bits(100**power) for power in range(3, 8)]
    assert hash_bits == sorted(set(hash_bits))


def test_next_slot_probabilities_sum_to_one(model):
    masses = model.maxent.masses
    next_slots = np.flatnonzero(masses)
    sequences = np.column_stack(
        [np.full((len(next_slots), 2), next_slots[[5, 9]]), next_slots]
    )
    log_ratios = model.maxent.log10_per_mass(
        sequences.ravel(), np.arange(len(next_slots) + 1) * 3
    )[2::3]
    assert (10**log_ratios * masses[next_slots]).sum() == pytest.approx(1, abs=1e-5)


def test_observed_minus_expected_counts_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    masses = rng.random(N_SLOTS) + 1
    slots = rng.integers(0, 40, 50)
    offsets = np.array([0, 20, 50])
    shape = MaxEnt.untrained(masses, hash_bits=3).weights.shape
    weights, direction = rng.normal(size=(2, *shape)).astype(np.float32)
    counts = np.zeros((2, *shape), np.float32)
    MaxEnt(masses, weights).add_counts(counts, slots, offsets)
    score_plus, score_minus = (
        MaxEnt(masses, weights + step * direction).log10_per_mass(slots, offsets).sum()
        for step in (0.01, -0.01)
    )
    numerical_derivative = (score_plus - score_minus) / 0.02 * math.log(10)
    assert ((counts[0] - counts[1]) * direction).sum() == pytest.approx(
        numerical_derivative, rel=0.01
    )


@pytest.mark.parametrize(("number", "most_bytes"), [(0, 1), (2, 5.1)])
def test_feature_counts_are_serialized_compactly_without_loss(number, most_bytes):
    slots = np.minimum(np.random.default_rng(1).zipf(1.3, 20_000), 499)
    offsets = np.array([0, 5000, 20_000])
    model = MaxEnt.untrained(np.ones(500), hash_bits=10)
    level = model._levels[number]
    columns = {"slots": as_binary(slots.astype(np.uint16), offsets)}
    counts_table = pa.Table.from_batches(
        lm_scoring._compute_feature_counts(
            SimpleNamespace(value=level), [pa.record_batch(columns)]
        )
    )
    assert counts_table.nbytes < most_bytes * level.weights.size

    counts = np.zeros((2, *model.weights.shape), np.float32)
    model.add_counts(counts, slots, offsets)
    observed, expected = counts[:, number].reshape(2, -1)
    assert observed.max() > 255 and observed.sum() == len(level.weights) * len(slots)
    steps = (observed - expected) / (lm_scoring.PRIOR_COUNT + (observed + expected) / 2)
    shards = (counts_table.slice(row, 1) for row in range(len(counts_table)))
    states = pa.concat_tables(map(lm_scoring._apply_gradient_step, shards))
    weights = np.frombuffer(b"".join(states["cells"].to_pylist()), np.float32)
    np.testing.assert_allclose(weights, lm_scoring.STEP_SIZE * steps, atol=1e-6)


def test_computes_four_contexts_within_each_text_using_two_hashes_per_token(
    monkeypatch,
):
    def reference_hash(*values):
        combined = 0
        for value in values:
            combined = (combined + value) * int(GOLDEN_RATIO_64) % 2**64
        return mix(np.array([combined], np.uint64))[0]

    texts = [[7, 0, 499, 7], [3], [], [250, 1, 2]]
    expected = []
    hashed_values = []
    for text in texts:
        prev2_slot = prev_slot = prev_range = 0
        for slot in text:
            features = [prev_slot], [prev_slot, prev2_slot], [prev2_slot], [prev_range]
            expected.append([reference_hash(*values) for values in features])
            prev2_slot = prev_slot
            prev_slot = slot + 1
            prev_range = slot * maxent.N_CONTEXT_RANGES // 500 + 1
    monkeypatch.setattr(
        maxent, "mix", lambda values: hashed_values.extend(values) or mix(values)
    )
    slots = np.array(sum(texts, []))
    offsets = np.cumsum([0, *map(len, texts)])
    np.testing.assert_array_equal(
        np.transpose(maxent._hash_contexts(slots, offsets, 500)), expected
    )
    assert len(hashed_values) == 2 * len(slots)


def test_scoring_multi_slice_batch_yields_single_output_batch():
    slots = np.random.default_rng(2).integers(0, 500, 200_000)
    offsets = np.arange(101) * 2000
    level = MaxEnt.untrained(np.arange(1.0, 501), hash_bits=4)._levels[-1]
    columns = {
        "row": np.arange(100),
        "slots": as_binary(slots.astype(np.uint16), offsets),
    }
    (scored_batch,) = lm_scoring._compute_log_probs(
        SimpleNamespace(value=level), [pa.record_batch(columns)]
    )
    assert scored_batch["row"].to_pylist() == list(range(100))
    np.testing.assert_allclose(
        scored_batch["log"], level.log10(slots, offsets).reshape(100, -1).sum(1)
    )


def test_model_fit_on_empty_corpus_returns_zero_scores(spark):
    empty_df = make_documents_df(spark, [])
    model = LanguageModel.fit(empty_df, n_steps=1, hash_bits=4)
    assert collect_sorted_rows(model.score(empty_df)) == []
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, [(1, "two words")]))
    ) == [(1, 3, 0, 0, 0, 0)]
