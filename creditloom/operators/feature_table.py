"""A numeric feature table that stays cheap to plan and shuffle with any number of features."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from creditloom.functions.names import build_safe_name_map
from creditloom.functions.quoting import double_array, quote
from creditloom.runtime import materialize, create_metadata_df

VECTOR_COL = "vector"


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame of id columns and one array column, ``vector``, with element names in ``names``.

    A thousand separate columns exceed the limits of whole-stage code generation and slow down
    query optimization, and column names cannot differ only in case. Features are therefore packed
    into one array and expanded to columns (``wide``) or rows (``long``) only when needed.

    ``is_stored`` is true if the rows are a checkpoint or are selected from one.
    """

    frame: DataFrame
    names: tuple[str, ...]
    is_stored: bool = False

    def __post_init__(self) -> None:
        duplicates = sorted(
            name for name, count in Counter(self.names).items() if count > 1
        )
        if duplicates:
            raise ValueError(f"feature names occur more than once: {duplicates}")

    @classmethod
    def pack(
        cls, df: DataFrame, id_cols: Sequence[str], features: Mapping[str, str]
    ) -> FeatureTable:
        """Build a table from id columns and one SQL expression per feature name."""
        vector_expr = f"{double_array(features.values())} AS {VECTOR_COL}"
        return cls(df.selectExpr(*map(quote, id_cols), vector_expr), tuple(features))

    @classmethod
    def from_wide(cls, df: DataFrame, columns: Mapping[str, str]) -> FeatureTable:
        """Build a table from wide format, given each feature's column. Other columns become ids."""
        feature_cols = set(columns.values())
        id_cols = [name for name in df.columns if name not in feature_cols]
        return cls.pack(
            df, id_cols, {name: quote(column) for name, column in columns.items()}
        )

    @property
    def ids(self) -> list[str]:
        """The names of the non-feature columns."""
        return [name for name in self.frame.columns if name != VECTOR_COL]

    def expressions(self, names: Iterable[str] | None = None) -> dict[str, str]:
        """Return SQL expressions that read the named features (all by default) from ``frame``."""
        feature_exprs = {
            name: f"get({VECTOR_COL}, {index})" for index, name in enumerate(self.names)
        }
        return (
            feature_exprs
            if names is None
            else {name: feature_exprs[name] for name in names}
        )

    def with_frame(self, df: DataFrame) -> FeatureTable:
        """Return a table with the same feature names, backed by a different DataFrame."""
        return FeatureTable(df, self.names)

    def where(self, condition: str) -> FeatureTable:
        """Filter rows by a SQL condition."""
        return replace(self, frame=self.frame.where(condition))

    def complete_rows(self) -> FeatureTable:
        """Drop rows in which any feature is null."""
        return self.where(f"forall({VECTOR_COL}, value -> value IS NOT NULL)")

    def materialize(self) -> FeatureTable:
        """Materialize the table, unless already stored, so repeated reads do not recompute it."""
        return (
            self
            if self.is_stored
            else FeatureTable(materialize(self.frame), self.names, True)
        )

    def select(self, names: Iterable[str]) -> FeatureTable:
        """Select the named features in the given order."""
        names = tuple(names)
        if names == self.names:
            return self
        index_by_name = {name: str(index) for index, name in enumerate(self.names)}
        indices_expr = f"CAST(array({', '.join(index_by_name[name] for name in names)}) AS ARRAY<INT>)"
        # Bind the vector to ``whole`` first. If the inner lambda referenced the column directly,
        # Spark would inline its expression and re-evaluate it for every element.
        vector_expr = f"transform(array({VECTOR_COL}), whole -> transform({indices_expr}, i -> whole[i]))[0]"
        return FeatureTable(
            self.frame.withColumn(VECTOR_COL, expr(vector_expr)), names, self.is_stored
        )

    def drop(self, names: Iterable[str]) -> FeatureTable:
        """Drop the named features."""
        excluded = set(names)
        return self.select(name for name in self.names if name not in excluded)

    def prefixed(self, prefix: str) -> FeatureTable:
        """Add a prefix to every feature name."""
        return FeatureTable(self.frame, tuple(prefix + name for name in self.names))

    def attach(
        self,
        others: Sequence[FeatureTable],
        keys: Sequence[str],
        count_as: str | None = None,
    ) -> FeatureTable:
        """Left join the features and extra id columns of tables with at most one row per key.

        Unmatched rows get null for all features of that table. If set, ``count_as`` names an
        extra column holding the number of tables that matched.
        """
        joined_df = self.frame
        vector_exprs = [VECTOR_COL]
        match_exprs = ["0"]
        for index, other in enumerate(others):
            right_vector_col = f"{VECTOR_COL}_{index}"
            right_df = other.frame.withColumnRenamed(VECTOR_COL, right_vector_col)
            joined_df = joined_df.join(
                hint_sort_merge_join(right_df), list(keys), "left"
            )
            vector_exprs.append(coalesce_vector(right_vector_col, len(other.names)))
            match_exprs.append(f"int({right_vector_col} IS NOT NULL)")
        count_exprs = (
            [f"{' + '.join(match_exprs)} AS {quote(count_as)}"] if count_as else []
        )
        concat_expr = f"concat({', '.join(vector_exprs)}) AS {VECTOR_COL}"
        names = self.names + tuple(name for other in others for name in other.names)
        id_cols = self.ids + [
            name for other in others for name in other.ids if name not in keys
        ]
        return FeatureTable(
            joined_df.selectExpr(*map(quote, id_cols), *count_exprs, concat_expr), names
        )

    def wide(
        self,
        columns: Mapping[str, str] | None = None,
        trailing_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return one column per feature, named by ``columns`` or else by ``build_safe_name_map``.

        Id columns come before the features, except those listed in ``trailing_cols``.
        """
        columns = columns or build_safe_name_map(self.names)
        leading_cols = [quote(name) for name in self.ids if name not in trailing_cols]
        feature_exprs = [
            f"{sql} AS {quote(columns[name])}"
            for name, sql in self.expressions().items()
        ]
        return self.frame.selectExpr(
            *leading_cols, *feature_exprs, *map(quote, trailing_cols)
        )

    def cells(self) -> DataFrame:
        """Explode to one row per id and feature, with a 1-based ``position`` and a ``value``."""
        id_cols = [quote(name) for name in self.ids]
        exploded_df = self.frame.selectExpr(
            *id_cols, f"posexplode({VECTOR_COL}) AS (position, value)"
        )
        return exploded_df.selectExpr(*id_cols, "position + 1 AS position", "value")

    def long(self, keep_nulls: bool = False) -> DataFrame:
        """Unpivot to rows of ids, ``feature`` and ``value``, dropping null values by default."""
        exploded_df = (
            self.cells() if keep_nulls else self.cells().where("value IS NOT NULL")
        )
        return self.with_names(exploded_df).select(
            *map(quote, self.ids), "feature", "value"
        )

    def catalog(self) -> DataFrame:
        """Return one row per ``feature``, with its 1-based ``position``."""
        rows = [(name, position) for position, name in enumerate(self.names, 1)]
        return create_metadata_df(
            self.frame.sparkSession, rows, "feature string, position int"
        )

    def with_names(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Add ``feature<suffix>`` to a DataFrame by joining on ``position<suffix>``.

        The broadcast side has one row per feature, regardless of the table's row count.
        """
        catalog_df = self.catalog().toDF(f"feature{suffix}", f"position{suffix}")
        return df.join(broadcast(catalog_df), f"position{suffix}")

    def per_feature(
        self, stats_df: DataFrame, count_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Left join statistics onto all features by ``position``, filling missing counts with 0."""
        return (
            self.catalog()
            .join(stats_df, "position", "left")
            .fillna(0, list(count_cols))
        )


def coalesce_vector(vector_expr: str, width: int) -> str:
    """Return a SQL expression that replaces a null vector with an array of ``width`` nulls."""
    return f"coalesce({vector_expr}, array_repeat(double(NULL), {width}))"


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that contains vectors.

    Spark estimates an array's size as a single element, so it would otherwise broadcast tables
    hundreds of times larger than the broadcast threshold.
    """
    return df.hint("merge")
