"""Test the queries on the shared tables and the pipeline on synthetic test cases."""

import re
import zlib

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from creditloom.llm import queries
from creditloom.llm.__main__ import main
from creditloom.llm.packing import assemble_sequences
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, make_documents_df, generate_text
from tests.llm.test_tokens import REFERENCE_TOKENIZER
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def docs(medium_dir):
    return pd.read_parquet(f"{medium_dir}/documents.parquet")


@pytest.fixture(autouse=True)
def default_batch_size(spark):
    """Reset the Arrow batch size set by the pipeline so it does not leak into other tests."""
    yield
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_SETTING)


def is_in_fold_two(doc_ids, n_folds):
    return [zlib.crc32(str(doc_id).encode()) % n_folds == 2 for doc_id in doc_ids]


def test_jaccard_components_match_reference_sql(spark, medium_dir):
    expected = run_sql(queries.JACCARD_COMPONENTS_SQL, medium_dir)
    assert_tables_equal(queries.jaccard_components(spark, medium_dir), expected)


def test_language_accuracy_on_held_out_documents(spark, medium_dir, docs):
    result_pdf = queries.document_languages(spark, medium_dir).toPandas().merge(docs)
    assert list(result_pdf.held_out) == is_in_fold_two(result_pdf.doc_id, 4) and len(
        result_pdf
    ) == len(docs)
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.98


def test_per_class_quality_accuracy_on_held_out_documents(spark, medium_dir):
    labels_pdf = pd.read_parquet(f"{medium_dir}/labels.parquet")
    result_pdf = (
        queries.quality_scores(spark, medium_dir)
        .where("held_out")
        .toPandas()
        .merge(labels_pdf)
    )
    assert all(is_in_fold_two(result_pdf.doc_id, 4))
    assert (result_pdf.predicted == result_pdf.quality).groupby(
        result_pdf.quality
    ).mean().min() > 0.9


def test_detects_all_verbatim_benchmark_items(spark, medium_dir):
    query = """SELECT doc_id, item_id FROM documents, benchmark
                   WHERE contains(documents.text, benchmark.text)"""
    verbatim_pairs = {
        tuple(pair.values()) for pair in run_sql(query, medium_dir).to_pylist()
    }
    detected_pairs = {
        row[:2]
        for row in collect_sorted_rows(queries.benchmark_leaks(spark, medium_dir))
    }
    assert verbatim_pairs <= detected_pairs and len(detected_pairs) <= 1.1 * len(
        verbatim_pairs
    )


def test_surrogate_texts_replaces_all_pii(spark, medium_dir, docs):
    pii_pattern = re.compile(
        r"\S+@[\w.]+|\d{16}|555-\d{4}|\d+(?:\.\d+){3}|\b[0-9a-fA-F]{40}\b"
    )
    merged_pdf = (
        queries.surrogate_texts(spark, medium_dir).toPandas().merge(docs, on="doc_id")
    )
    assert len(merged_pdf) == len(docs)
    for anonymized, original in zip(merged_pdf.text_x, merged_pdf.text_y):
        mentions = pii_pattern.findall(original)
        assert not any(mention in anonymized for mention in mentions) and (
            mentions or anonymized == original
        )


def test_cli_writes_token_counts_matching_reference_tokenizer(
    spark, medium_dir, docs, tmp_path
):
    main(["token_counts", medium_dir, str(tmp_path / "counts")])
    result_pdf = pd.read_parquet(tmp_path / "counts").merge(docs)
    encodings = REFERENCE_TOKENIZER.encode_batch(
        list(result_pdf.text), add_special_tokens=False
    )
    assert list(result_pdf.n_tokens) == list(map(len, encodings)) and len(
        result_pdf
    ) == len(docs)
    assert result_pdf.over_limit.equals(result_pdf.n_tokens > 1024)


def test_packed_sequence_count_is_near_optimal(spark, medium_dir, docs):
    pieces_pdf = queries.packed_sequences(spark, medium_dir).toPandas()
    assert pieces_pdf.sequence_id.nunique() < 1.005 * pieces_pdf.length.sum() / 2048
    for piece in pieces_pdf.merge(docs[:50]).itertuples():
        token_ids = [
            *REFERENCE_TOKENIZER.encode(piece.text, add_special_tokens=False).ids,
            0,
        ]
        piece_token_ids = np.array(
            token_ids[piece.start : piece.start + piece.length], "<u4"
        )
        assert piece.ids_crc32 == zlib.crc32(piece_token_ids)


def test_shard_sizes_are_within_one_document_of_target(spark, medium_dir, docs):
    result_pdf = queries.balanced_shards(spark, medium_dir).toPandas().merge(docs)
    assert list(result_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in result_pdf.text
    ]
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert list(shard_sizes) == pytest.approx(
        [shard_sizes.sum() / 40] * 40, abs=int(result_pdf["size"].max())
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    result_pdf = queries.language_model_scores(spark, medium_dir).toPandas()
    assert list(result_pdf.held_out) == is_in_fold_two(result_pdf.doc_id, 7)
    assert set(result_pdf.train_tokens) == {
        result_pdf.n_tokens[~result_pdf.held_out].sum()
    }
    totals = result_pdf[result_pdf.held_out].sum()
    assert (totals.score - totals.base_score) / totals.n_tokens > 0.2


def write_corpus(spark, output_dir, input_rows, benchmark_items):
    make_documents_df(spark, input_rows, "lang string").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        enumerate(benchmark_items), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    """Run the pipeline end to end. The benchmark item and email address are synthetic."""
    languages = list(SYLLABLES)
    clean_rows = [
        (n, generate_text(n, 150, languages[n % 4]), languages[n % 4])
        for n in range(80)
    ]
    benchmark_item = generate_text(500, 30)
    dirty_rows = [
        (100, "1234 !!", "ka"),
        (101, clean_rows[0][1], "ka"),
        (102, clean_rows[4][1] + " kaki", "ka"),
        (103, f"{generate_text(103, 90)} {benchmark_item}", "ka"),
        (104, f"{generate_text(104, 90)} someone@example.org", None),
    ]
    edge_case_rows = [
        (*row, None) for row in EDGE_CASE_ROWS if row[0] not in (905, 906)
    ]
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, clean_rows + dirty_rows + edge_case_rows, [benchmark_item]
        ),
    )
    retained_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            packed_df.where("piece = 0").select("doc_id")
        )
    ]
    assert retained_ids == [None, *range(80), 104, 904, 907]
    sequences = (
        memoryview(row.ids).cast("I") for row in assemble_sequences(packed_df).collect()
    )
    decoded_text = "".join(
        REFERENCE_TOKENIZER.decode(list(token_ids)) for token_ids in sequences
    )
    assert (
        clean_rows[1][1] in decoded_text
        and "@" in decoded_text
        and "someone" not in decoded_text
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
        )
        == []
    )
