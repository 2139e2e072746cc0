"""Jobs for individual feature groups, their intermediate aggregates, and encoding new rows.

Feature groups are saved in wide format. Their columns depend on the categories in the data, so
the jobs return them in long format, with one row per applicant and feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditloom.operators.encoding import (
    Vocabulary,
    compute_vocabulary_df,
    vocabularies_to_df,
)
from creditloom.operators.feature_table import FeatureTable, hint_sort_merge_join
from creditloom.operators.rollup import (
    Aggregates,
    SummaryStats,
    average_features_by_key,
    aggregate_features,
)
from creditloom.plans import applications, bureau, intake, pos_cash
from creditloom.plans.matrix import (
    ENCODED_TABLES,
    VocabularyCache,
    build_feature_group,
    get_vocabulary_source,
)
from creditloom.runtime import run_in_parallel
from creditloom.sources.output import JobOutput
from creditloom.sources.schemas import (
    APPLICANT_KEY,
    DATASET_COL,
    RAW_LINES_TABLE,
    TARGET_COL,
)
from creditloom.sources.tables import SourceTables


def application_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode train and test applications with a shared vocabulary and save both datasets."""
    output = JobOutput(spark, output_dir)
    encoded = build_feature_group(
        "application", SourceTables.in_folder(spark, data_dir)
    )
    datasets = {
        "train": encoded.frame.where(applications.IS_TRAIN).drop(DATASET_COL),
        "test": encoded.frame.where(applications.IS_TEST).drop(DATASET_COL, TARGET_COL),
    }

    def save_dataset(dataset: str) -> None:
        output.save_features(dataset, encoded.with_frame(datasets[dataset]))

    run_in_parallel(spark, save_dataset, datasets)
    return encoded.long()


def bureau_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate bureau credits and their balances per applicant: overall, active and closed."""
    return _build_and_save_block("bureau", spark, data_dir, output_dir).long()


def previous_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate previous applications per applicant: overall, approved and refused."""
    return _build_and_save_block("previous", spark, data_dir, output_dir).long()


def pos_cash_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate POS and cash loan balances by loan, then into one complete row per applicant."""
    return _build_and_save_block("pos_cash", spark, data_dir, output_dir).long()


def installment_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each applicant's payment timeliness and completeness, in ten columns."""
    return _build_and_save_block("installment", spark, data_dir, output_dir).wide()


def credit_card_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate credit card statements and utilization ratios by card, then by applicant."""
    return _build_and_save_block("credit_card", spark, data_dir, output_dir).long()


def _build_and_save_block(
    group_name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> FeatureTable:
    table = build_feature_group(
        group_name, SourceTables.in_folder(spark, data_dir)
    ).materialize()
    JobOutput(spark, output_dir).save_features(group_name, table)
    return table


def bureau_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate balances per bureau credit: months covered, and share and count per status."""
    balances_df = SourceTables.in_folder(spark, data_dir)["bureau_balance"]
    return bureau.aggregate_balances_by_credit(
        balances_df, Vocabulary.learn(balances_df)
    ).long()


def bureau_balance_by_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau balances by credit, then by applicant."""
    sources = SourceTables.in_folder(spark, data_dir)
    balances_df = sources["bureau_balance"]
    credit_features = bureau.aggregate_balances_by_credit(
        balances_df, Vocabulary.learn(balances_df)
    )
    return bureau.build_balance_features(sources["bureau"], credit_features).long()


def pos_latest_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known term (number of installments) of each POS or cash loan."""
    return pos_cash.get_latest_terms(
        SourceTables.in_folder(spark, data_dir)["pos_cash_balance"]
    )


def category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each string column's categories and encoding type (label or one-hot)."""
    sources = SourceTables.in_folder(spark, data_dir)
    vocabulary_df = compute_vocabulary_df(
        {table: get_vocabulary_source(sources, table) for table in ENCODED_TABLES}
    )
    return JobOutput(spark, output_dir).save_table("vocabulary", vocabulary_df)


def encode_new_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each applicant's latest raw record with the saved training vocabulary."""
    sources = SourceTables.in_folder(spark, data_dir)
    vocabularies = {"application": VocabularyCache(sources)["application"]}
    vocabulary_df = JobOutput(spark, output_dir).save_table(
        "vocabulary", vocabularies_to_df(spark, vocabularies)
    )
    valid_df, _ = intake.parse(sources[RAW_LINES_TABLE])
    latest_df = intake.newest_per_applicant(valid_df).drop("line_id", "file_name")
    vocabulary = Vocabulary.from_table(vocabulary_df, "application")
    encoded = applications.features(
        applications.clean_test_applications(latest_df), vocabulary, [APPLICANT_KEY]
    )
    return encoded.long(keep_nulls=True)


def schema_driven_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line items by order, then by customer, reusing the operators on another schema.

    Line items are aggregated before the join to orders, so the join sees one row per order.
    """
    sources = SourceTables.in_folder(spark, data_dir)
    line_items_df = sources["lineitem"]
    encoding = Vocabulary.learn(line_items_df).encode(
        line_items_df, ["l_orderkey", "l_partkey", "l_suppkey"]
    )
    agg_spec = [
        Aggregates.of(encoding.indicators, ["mean"]),
        SummaryStats(encoding.columns),
    ]
    order_features = aggregate_features(line_items_df, ["l_orderkey"], agg_spec)
    order_customers_df = sources["orders"].selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey"
    )
    joined = order_features.with_frame(
        hint_sort_merge_join(order_features.frame).join(
            order_customers_df, "l_orderkey"
        )
    )
    return average_features_by_key(joined, "o_custkey").prefixed("line_").long()
