"""A persisted feature matrix, updated incrementally from monthly balance and payment batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.functions.names import build_safe_name_map
from creditloom.functions.quoting import double_array, quote
from creditloom.operators.encoding import Vocabulary
from creditloom.operators.feature_table import (
    VECTOR_COL,
    FeatureTable,
    hint_sort_merge_join,
    coalesce_vector,
)
from creditloom.operators.keys import LookupTable
from creditloom.plans.matrix import FEATURE_GROUPS, FeatureMatrix, build_feature_group
from creditloom.runtime import run_in_parallel, union_all
from creditloom.sources.keyed_table import Delivery, KeyedTable
from creditloom.sources.output import JobOutput, get_wide_parquet_options
from creditloom.sources.schemas import APPLICANT_KEY, CREDIT_KEY, DATASET_COL
from creditloom.sources.tables import SourceTables

# Maps each table that receives monthly batches to the feature group derived from it.
MONTHLY_TABLE_FEATURE_GROUPS = {
    "bureau_balance": "bureau",
    "pos_cash_balance": "pos_cash",
    "installments_payments": "installment",
    "credit_card_balance": "credit_card",
}


class IncrementalFeatureMatrix:
    """The wide matrix as a keyed table, with its column mapping and vocabularies in each commit.

    Medians are not mergeable, so a feature group is recomputed from the full history of the
    applicants in a batch. Other rows are neither recomputed nor rewritten, unless the batch adds a
    category to the stored vocabulary, which changes the group for every applicant who has it.
    """

    def __init__(self, output: JobOutput) -> None:
        path = output.path("stored_matrix")
        keys = [APPLICANT_KEY]
        self._table = KeyedTable(
            output.spark, path, keys, get_wide_parquet_options(keys)
        )

    def read(self) -> FeatureTable:
        """Return the matrix as of the latest batch."""
        return FeatureTable.from_wide(
            self._table.read(), self._table.properties["columns"]
        )

    def create(self, sources: SourceTables) -> None:
        """Build and persist the matrix from the source tables, unless it already exists."""
        if not self._table.exists:
            matrix = FeatureMatrix.build(sources)
            group_features = {
                name: group.names for name, group in matrix.blocks.items()
            }
            self._upsert(matrix.table, group_features, matrix.vocabularies)

    def refresh(
        self, sources: SourceTables, new_rows: Mapping[str, DataFrame], batch: Delivery
    ) -> None:
        """Apply a batch of ``new_rows`` from tables in ``MONTHLY_TABLE_FEATURE_GROUPS``.

        ``sources`` must already include the new rows.
        """
        if self._table.has_applied(batch) or not new_rows:
            return
        vocab_json = self._table.properties["vocabularies"]
        stored_vocabs = {
            table: Vocabulary.from_json(content)
            for table, content in vocab_json.items()
        }
        vocabularies = stored_vocabs | {
            table: stored_vocabs[table].merged(
                Vocabulary.learn(new_rows[table], exclude=[DATASET_COL])
            )
            for table in new_rows.keys() & stored_vocabs.keys()
        }

        def recompute_group(table: str) -> tuple[LookupTable, FeatureTable]:
            changed_df = new_rows[table]
            if vocabularies.get(table) != stored_vocabs.get(table):
                changed_df = sources["bureau" if table == "bureau_balance" else table]
            applicants, histories = _load_affected_histories(changed_df, table, sources)
            group = build_feature_group(
                MONTHLY_TABLE_FEATURE_GROUPS[table],
                sources.replacing(histories),
                vocabularies,
            )
            return applicants, group.materialize()

        recomputed = run_in_parallel(sources.spark, recompute_group, new_rows)
        updated_groups = {
            MONTHLY_TABLE_FEATURE_GROUPS[table]: result
            for table, result in recomputed.items()
        }
        self._upsert(*self._with_fresh_blocks(updated_groups), vocabularies, batch)

    def _with_fresh_blocks(
        self, updated_groups: Mapping[str, tuple[LookupTable, FeatureTable]]
    ) -> tuple[FeatureTable, dict[str, Sequence[str]]]:
        """Return the updated rows of the affected applicants and the feature names of each group.

        If a group's feature list has changed, its recomputed rows cover every applicant who has it.
        """
        columns = self._table.properties["columns"]
        group_features = dict(self._table.properties["blocks"])
        affected_keys_df = union_all(
            *(applicants.frame for applicants, _ in updated_groups.values())
        )
        wide_df = self._table.rows_of(
            LookupTable.of_keys(affected_keys_df, [APPLICANT_KEY])
        )
        id_cols = [
            quote(name) for name in wide_df.columns if name not in columns.values()
        ]
        stored_exprs = (
            f"{double_array(quote(columns[name]) for name in group_features[group])} AS stored_{group}"
            for group in FEATURE_GROUPS
        )
        df = wide_df.selectExpr(*id_cols, *stored_exprs)
        group_exprs = {group: f"stored_{group}" for group in FEATURE_GROUPS}
        for group, (applicants, table) in updated_groups.items():
            # If an applicant no longer has a row in this group, nulls overwrite the stored values.
            vector_expr = (
                f"{coalesce_vector(VECTOR_COL, len(table.names))} AS fresh_{group}"
            )
            joined_df = applicants.frame.join(
                hint_sort_merge_join(table.frame), APPLICANT_KEY, "left"
            )
            vectors_df = hint_sort_merge_join(
                joined_df.selectExpr(APPLICANT_KEY, vector_expr)
            )
            df = df.join(vectors_df, APPLICANT_KEY, "left")
            if tuple(group_features[group]) == table.names:
                group_exprs[group] = f"coalesce(fresh_{group}, stored_{group})"
            else:
                group_exprs[group] = coalesce_vector(f"fresh_{group}", len(table.names))
                group_features[group] = table.names
        df = df.selectExpr(
            *id_cols, f"concat({', '.join(group_exprs.values())}) AS {VECTOR_COL}"
        )
        return (
            FeatureTable(
                df,
                tuple(
                    name for group in FEATURE_GROUPS for name in group_features[group]
                ),
            ),
            group_features,
        )

    def _upsert(
        self,
        matrix: FeatureTable,
        group_features: Mapping[str, Sequence[str]],
        vocabularies: Mapping[str, Vocabulary],
        batch: Delivery | None = None,
    ) -> None:
        properties = {
            "columns": build_safe_name_map(
                matrix.names, assigned=self._table.properties.get("columns")
            ),
            "blocks": group_features,
            "vocabularies": {
                table: vocab.to_json() for table, vocab in vocabularies.items()
            },
        }
        self._table.upsert(matrix.wide(properties["columns"]), batch, properties)


def _load_affected_histories(
    changed_df: DataFrame, table: str, sources: SourceTables
) -> tuple[LookupTable, dict[str, DataFrame]]:
    """Return the affected applicants and the source rows needed to rebuild their feature group."""
    if table != "bureau_balance":
        applicants = LookupTable.of_keys(changed_df, [APPLICANT_KEY])
        return applicants, {table: applicants.keep(sources[table])}
    changed_credits_df = LookupTable.of_keys(changed_df, [CREDIT_KEY]).keep(
        sources["bureau"]
    )
    applicants = LookupTable.of_keys(changed_credits_df, [APPLICANT_KEY])
    credits_df = applicants.keep(sources["bureau"])
    balances_df = LookupTable.of_keys(credits_df, [CREDIT_KEY]).keep(sources[table])
    return applicants, {"bureau": credits_df, table: balances_df}
