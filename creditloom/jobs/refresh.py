"""Jobs that incrementally update stored features from a delivery (a batch of new rows).

Each delivery has an ID, and the stored table records a fingerprint of its rows. Replaying an ID
with the same rows is a no-op, regardless of their source path. Reusing it with different rows is
rejected.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from creditloom.plans import installments
from creditloom.plans.stored_matrix import (
    MONTHLY_TABLE_FEATURE_GROUPS,
    IncrementalFeatureMatrix,
)
from creditloom.sources.keyed_table import Delivery
from creditloom.sources.output import JobOutput
from creditloom.sources.schemas import APPLICANT_KEY
from creditloom.sources.stored_rollup import IncrementalRollup
from creditloom.sources.tables import SourceTables, get_table_path


def upsert_installment_features(
    output: JobOutput, payments_df: DataFrame, delivery_id: str
) -> DataFrame:
    """Merge payments into the stored installment features; the first delivery creates the table.

    Returns the stored features with a ``change_kind``: 'untouched' for an applicant with no
    payments in this delivery, 'inserted' for one with no prior payments, and 'updated' otherwise.
    """
    rollup = IncrementalRollup(
        output, "installment_features", installments.PAYMENT_BEHAVIOUR_ROLLUP
    )
    rollup.add(payments_df, Delivery.of_rows(delivery_id, {"payments": payments_df}))
    delivery_counts_df = payments_df.groupBy(APPLICANT_KEY).agg(
        expr("count(1) AS n_delivered")
    )
    change_kind = """CASE WHEN n_delivered IS NULL THEN 'untouched'
                          WHEN n_delivered = n_payments THEN 'inserted'
                          ELSE 'updated' END AS change_kind"""
    joined_df = rollup.read().join(delivery_counts_df, APPLICANT_KEY, "left")
    return joined_df.selectExpr(APPLICANT_KEY, *installments.FEATURE_NAMES, change_kind)


def refresh_matrix(
    output: JobOutput,
    sources: SourceTables,
    new_rows: Mapping[str, DataFrame],
    delivery_id: str,
) -> DataFrame:
    """Update the stored matrix for rows appended to the sources and return it in long format."""
    stored_matrix = IncrementalFeatureMatrix(output)
    stored_matrix.refresh(sources, new_rows, Delivery.of_rows(delivery_id, new_rows))
    return stored_matrix.read().long()


def refresh_installment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_id: str = "",
) -> DataFrame:
    """Merge a delivery's payments into the stored features, once per ``delivery_id``."""
    payments_df = SourceTables.in_folder(spark, data_dir)["installments_payments"]
    return upsert_installment_features(
        JobOutput(spark, output_dir), payments_df, delivery_id
    )


def refresh_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str = "",
    delivery_id: str = "",
) -> DataFrame:
    """Create the stored matrix or, given a delivery and its ID, update it incrementally.

    ``delivery_dir`` contains new rows for the monthly tables. These rows must already have been
    appended to ``data_dir`` as well.
    """
    output = JobOutput(spark, output_dir)
    sources = SourceTables.in_folder(spark, data_dir)
    IncrementalFeatureMatrix(output).create(sources)
    if not delivery_dir:
        return IncrementalFeatureMatrix(output).read().long()
    delivery_tables = SourceTables.in_folder(spark, delivery_dir)
    new_rows = {
        table: delivery_tables[table]
        for table in MONTHLY_TABLE_FEATURE_GROUPS
        if output.storage.exists(get_table_path(delivery_dir, table))
    }
    if not new_rows:
        raise FileNotFoundError(
            f"{delivery_dir} holds none of the tables {list(MONTHLY_TABLE_FEATURE_GROUPS)}"
        )
    return refresh_matrix(output, sources, new_rows, delivery_id)
