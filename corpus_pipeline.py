"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema.
The first stage drops null and empty texts, the second drops duplicate rows, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from creditloom.llm.decontamination import decontaminate
from creditloom.llm.jaccard import drop_near_duplicates
from creditloom.llm.language import fit_language_identifier, filter_identified_documents
from creditloom.llm.packing import chunk_documents, pack
from creditloom.llm.queries import read_table, get_surrogate_key
from creditloom.llm.surrogates import replace_personal_data
from creditloom.runtime import new_scratch_path, start_session

# Each chunk carries up to 8 KB of token ids, so a pool of this size still sorts in memory.
PACKING_POOL_SIZE = 20_000

# The JVM and each Python worker hold several copies of an Arrow batch, outside Spark's heap.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "8m"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless the session already configures a batch size."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop texts that are ambiguous or have no letters.

    Unlabelled rows can pass the filter, but if no row has a ``lang`` label, there is nothing to
    train on and the result is empty.
    """
    _set_default_arrow_batch_size(spark)
    return filter_identified_documents(docs, fit_language_identifier(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (0.8 similarity on five-word shingles)."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` if present."""
    masked_df = replace_personal_data(docs, get_surrogate_key(spark), count_column=None)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    _set_default_arrow_batch_size(spark)
    packed_df = pack(chunk_documents(docs), pool_pieces=PACKING_POOL_SIZE)
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to shared scratch storage."""
    docs = read_table(spark, sf_dir)
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with the tables documents and benchmark"
    )
    parser.add_argument("result_dir", help="new Parquet folder for the packed pieces")
    options = parser.parse_args()
    run(start_session("corpus_pipeline"), options.data_dir).write.parquet(
        options.result_dir
    )
