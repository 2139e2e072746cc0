"""Build the feature matrix by joining applications with five credit history feature groups."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from creditloom.operators.encoding import Vocabulary
from creditloom.operators.feature_table import FeatureTable
from creditloom.plans import (
    applications,
    bureau,
    credit_card,
    installments,
    pos_cash,
    previous,
)
from creditloom.runtime import run_in_parallel, create_metadata_df
from creditloom.sources.schemas import APPLICANT_KEY, DATASET_COL
from creditloom.sources.tables import SourceTables

HISTORY_FEATURE_GROUPS = (
    "bureau",
    "previous",
    "pos_cash",
    "installment",
    "credit_card",
)
FEATURE_GROUPS = ("application", *HISTORY_FEATURE_GROUPS)

ENCODED_TABLES = (
    "application",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
)


def get_vocabulary_source(sources: SourceTables, table: str) -> DataFrame:
    """Return the rows to fit a vocabulary on: cleaned for application tables, raw otherwise."""
    cleaners = {
        "application": applications.clean,
        "previous_application": previous.clean,
    }
    return (cleaners[table](sources) if table in cleaners else sources[table]).drop(
        DATASET_COL
    )


class VocabularyCache(dict[str, Vocabulary]):
    """Vocabularies for ``ENCODED_TABLES``, each fitted lazily on first access."""

    def __init__(self, sources: SourceTables) -> None:
        super().__init__()
        self._sources = sources

    def __missing__(self, table: str) -> Vocabulary:
        self[table] = Vocabulary.learn(get_vocabulary_source(self._sources, table))
        return self[table]


def build_feature_group(
    group_name: str,
    sources: SourceTables,
    vocabularies: Mapping[str, Vocabulary] | None = None,
) -> FeatureTable:
    """Build one of ``FEATURE_GROUPS``. Vocabularies are fitted on the sources if not provided."""
    vocab_by_table = VocabularyCache(sources) if vocabularies is None else vocabularies
    match group_name:
        case "application":
            return applications.features(
                applications.clean(sources), vocab_by_table["application"]
            )
        case "bureau":
            balance_summaries = bureau.aggregate_balances_by_credit(
                sources["bureau_balance"], vocab_by_table["bureau_balance"]
            )
            return bureau.features(
                sources["bureau"], vocab_by_table["bureau"], balance_summaries
            )
        case "previous":
            return previous.features(
                previous.clean(sources), vocab_by_table["previous_application"]
            )
        case "pos_cash":
            return pos_cash.features(
                sources["pos_cash_balance"], vocab_by_table["pos_cash_balance"]
            )
        case "installment":
            return installments.features(sources["installments_payments"])
        case "credit_card":
            statements_df = sources["credit_card_balance"]
            return credit_card.features(
                statements_df, vocab_by_table["credit_card_balance"]
            )
    raise ValueError(f"unknown block {group_name!r}; choose from {FEATURE_GROUPS}")


def join_feature_groups(feature_groups: Mapping[str, FeatureTable]) -> FeatureTable:
    """Join the history feature groups onto the applications. Raises on duplicate feature names."""
    return feature_groups["application"].attach(
        [feature_groups[name] for name in HISTORY_FEATURE_GROUPS], [APPLICANT_KEY]
    )


def build_feature_catalog(feature_groups: Mapping[str, FeatureTable]) -> DataFrame:
    """Return one row per ``feature``, with its group (``block``) and 1-based ``position``."""
    features = [
        (name, group_name)
        for group_name in FEATURE_GROUPS
        for name in feature_groups[group_name].names
    ]
    rows = [
        (name, group_name, position)
        for position, (name, group_name) in enumerate(features, 1)
    ]
    spark = feature_groups["application"].frame.sparkSession
    return create_metadata_df(spark, rows, "feature string, block string, position int")


def build_empty_feature_groups(sources: SourceTables) -> dict[str, FeatureTable]:
    """Build empty feature groups with the real feature names, computing only the vocabularies."""
    vocabularies = VocabularyCache(sources)
    empty_sources = SourceTables(
        sources.spark, lambda table: sources[table].where("false")
    )
    return run_in_parallel(
        sources.spark,
        lambda group_name: build_feature_group(group_name, empty_sources, vocabularies),
        FEATURE_GROUPS,
    )


@dataclass(frozen=True)
class FeatureMatrix:
    """The joined ``table``, with the feature groups (``blocks``) and vocabularies that built it."""

    table: FeatureTable
    blocks: Mapping[str, FeatureTable]
    vocabularies: VocabularyCache

    @classmethod
    def build(cls, sources: SourceTables) -> FeatureMatrix:
        """Materialize the six feature groups in parallel.

        Their join is lazy and runs each time ``table`` is read.
        """
        vocabularies = VocabularyCache(sources)
        feature_groups = run_in_parallel(
            sources.spark,
            lambda group_name: build_feature_group(
                group_name, sources, vocabularies
            ).materialize(),
            FEATURE_GROUPS,
        )
        return cls(join_feature_groups(feature_groups), feature_groups, vocabularies)
