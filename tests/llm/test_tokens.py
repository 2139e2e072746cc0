"""Test token ids, counts and packing against the tokenizer libraries and brute force."""

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from creditloom.llm import tokenizing
from creditloom.llm.packing import OpenBins, assemble_sequences, chunk_documents, pack
from creditloom.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_text_batch,
    make_documents_df,
    generate_text,
)
from tests.support import get_physical_plan, collect_sorted_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(
    str(TOKENIZER_DIR / tokenizing.DEFAULT_TOKENIZER)
)
ENCODER = tokenizing.load_encoder()

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2003'!.1²aé中😀\u0301",
    "'s",
    "'ll",
    "re",
    "<|endoftext|>",
    "<|end",
]
TEXT_STRATEGY = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=20)


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def encode_texts(texts, encoder=ENCODER):
    pre_tokens = encoder.pre_tokens(make_text_batch(texts))
    ids, offsets = encoder.encode(tokenizing.pre_tokens_to_arrow(pre_tokens))
    return [
        ids[start:end].tolist() for start, end in pairwise(offsets[pre_tokens.offsets])
    ]


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXT_STRATEGY, max_size=5))
def test_token_ids_match_reference_tokenizer(texts):
    assert encode_texts(texts) == list(map(library_ids, texts))


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 50)
    encoder = tokenizing.load_encoder()
    similar_texts = ["\n".join(char * n for n in range(20, 30)) for char in "a\0ж"]
    for text in [
        generate_text(1, 3000),
        generate_text(2, 30),
        generate_text(2, 30),
        *sorted(similar_texts * 2),
    ]:
        assert encode_texts([text], encoder) == [library_ids(text)]


def test_non_default_tokenizers_match_reference():
    texts = ["Hello,  wörld! It's 2024.", "", "  ", "<|endoftext|> again"]
    spm_path, bpe_path = (
        str(TOKENIZER_DIR / name)
        for name in ("piece_bpe_32k.model", "word_bpe_49k.json")
    )
    assert encode_texts(
        texts, tokenizing.load_encoder(spm_path)
    ) == SentencePieceProcessor(spm_path).encode(texts)
    expected = Tokenizer.from_file(bpe_path).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(texts, tokenizing.load_encoder(bpe_path)) == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("table_entries", [3, 100_000])
def test_token_counts_are_exact_and_shuffle_free_for_any_table_size(
    spark, table_entries
):
    input_rows = [*EDGE_CASE_ROWS, (1, "a<|endoftext|> b  \n")]
    counts_df = count_tokens(
        make_documents_df(spark, input_rows).checkpoint(), table_entries=table_entries
    )
    expected = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in input_rows
    ]
    assert sorted(collect_sorted_rows(counts_df), key=str) == sorted(expected, key=str)
    assert "Exchange" not in get_physical_plan(counts_df)


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_tree_matches_linear_search(lengths):
    bins, free_space = OpenBins(20, first_id=0), {}
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space.values() if space >= length), default=20
        )
        bin_id, offset = bins.place(length)
        assert free_space.get(bin_id, 20) == best_fit_space == 20 - offset
        free_space[bin_id] = best_fit_space - length


def test_documents_round_trip_through_packed_sequences(spark, many_tasks):
    input_rows = [
        *((n, generate_text(n, n)) for n in range(120)),
        (200, " a" * 255),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack(
        chunk_documents(make_documents_df(spark, input_rows), capacity=256), 256, 400
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    expected = []
    for doc_id, text in input_rows:
        ids = [*library_ids(text), 0]
        boundaries = [0, *range(len(ids), 0, -256)[::-1]]
        expected += [
            (doc_id, n, start, ids[start:end])
            for n, (start, end) in enumerate(pairwise(boundaries))
        ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert max(map(len, sequences.values())) <= 256
    assert sum(map(len, sequences.values())) == sum(len(chunk[3]) for chunk in expected)


def test_packing_is_near_optimal_and_ignores_partitioning_and_existing_offsets(spark):
    lengths = random.Random(0).choices(range(1, 900), k=3000)
    input_rows = [(doc_id, 0, length, "old") for doc_id, length in enumerate(lengths)]
    chunks_df = spark.createDataFrame(
        input_rows, "doc_id long, piece int, length long, offset string"
    )
    packed_rows = collect_sorted_rows(pack(chunks_df, pool_pieces=1000))
    assert packed_rows == collect_sorted_rows(
        pack(chunks_df.repartition(5), pool_pieces=1000)
    )
    assert len({row[3] for row in packed_rows}) <= 1.01 * sum(lengths) / 2048


def test_empty_input_returns_empty_results(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        collect_sorted_rows(count_tokens(empty_df))
        == collect_sorted_rows(pack(chunk_documents(empty_df)))
        == []
    )


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="1 to 8 tokens"):
        OpenBins(8, first_id=0).place(9)
