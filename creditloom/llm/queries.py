"""Corpus operators with production settings, applied to the tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit

from creditloom.llm.decontamination import find_leaks
from creditloom.llm.fingerprints import fingerprint_documents
from creditloom.llm.jaccard import cluster_near_duplicates
from creditloom.llm.language import fit_language_identifier, identify_languages
from creditloom.llm.lm_scoring import LanguageModel, encoded_corpus
from creditloom.llm.packing import chunk_documents, pack
from creditloom.llm.quality import fit_quality_classifier, score_quality
from creditloom.llm.sharding import assign_shards, record_size
from creditloom.llm.surrogates import replace_personal_data
from creditloom.llm.token_counts import count_tokens
from creditloom.operators.keys import LookupTable
from creditloom.runtime import materialize
from creditloom.sources.tables import get_table_path

TOKEN_LIMIT = 1024
N_SHARDS = 40
QUALITY_SCORE_THRESHOLD = 0.7

SURROGATE_KEY_SETTING = "spark.creditloom.surrogates.secret"
_FALLBACK_SURROGATE_KEY = "public key for trial runs"

# DuckDB equivalent of ``jaccard_components``; compares every pair of sets that share a shingle.
JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS partner, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = partner
    WHERE 100 * n >= 90 * (a.n_shingles + b.n_shingles - n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate secret. If unset, warn and use a publicly known key."""
    if key := spark.conf.get(SURROGATE_KEY_SETTING, ""):
        return key
    message = "%s is not set, so anyone can test guesses against the surrogates"
    logging.getLogger(__name__).warning(message, SURROGATE_KEY_SETTING)
    return _FALLBACK_SURROGATE_KEY


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold (fold 2); false for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(2)


def _with_held_out(df: DataFrame, held_out: Column) -> DataFrame:
    return df.select("doc_id", held_out.alias("held_out"), *df.columns[1:])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain, verbatim or with changed values."""
    return find_leaks(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the piecewise fingerprint of each document."""
    return fingerprint_documents(read_table(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, with a token ID checksum per chunk."""
    chunks = chunk_documents(read_table(spark, data_dir))
    return pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on three of four folds."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    held_out = is_held_out(4)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    train_df = LookupTable(labels, ["doc_id"]).attach(docs.where(~held_out))
    scores = score_quality(docs, fit_quality_classifier(train_df))
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return _with_held_out(scores.withColumn("predicted", predicted), held_out)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at Jaccard similarity >= 0.9 on 3-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir), shingle_words=3, similarity=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on three of four folds."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(4)
    return _with_held_out(
        identify_languages(docs, fit_language_identifier(docs.where(~held_out))),
        held_out,
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over 1,024 tokens."""
    counts = count_tokens(read_table(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and count the replacements."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log-probability under a model trained on six of seven folds."""
    docs = read_table(spark, data_dir)
    held_out = is_held_out(7)
    with encoded_corpus(docs, is_training=~held_out) as corpus:
        return _with_held_out(LanguageModel.fit(corpus).score(corpus), held_out)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 shards of nearly equal byte size.

    Documents are sorted by text checksum. This mixes the sources and keeps identical texts
    adjacent, so a group of duplicates is split only when it spans a shard boundary.
    """
    digests = read_table(spark, data_dir).select(
        "doc_id",
        record_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    sort_columns = ("text_crc32", "size", "doc_id")
    sharded_df = assign_shards(
        materialize(digests), N_SHARDS, col("size"), sort_columns
    )
    return sharded_df.selectExpr(
        *digests.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )
