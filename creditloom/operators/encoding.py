"""Automatic label encoding and one-hot encoding of string columns."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, lit
from pyspark.sql.types import NumericType

from creditloom.functions.quoting import quote, text_literal
from creditloom.operators.cleaning import union_with_source_label
from creditloom.operators.ordering import with_running_totals
from creditloom.runtime import create_metadata_df

# Cardinality limit for values that become feature columns. Exceeding it suggests that an id or
# free-text column was treated as categorical, so fitting fails rather than dropping values.
MAX_VOCABULARY_SIZE = 20_000

VOCABULARY_SCHEMA = (
    "table_name string, column_name string, value string, n_rows bigint, code int, "
    "encoding string, feature string"
)


@dataclass(frozen=True)
class ColumnCategories:
    """The distinct non-null values of a string column, in code point order, and their encoding."""

    values: tuple[str, ...] = ()
    one_hot: bool = False
    counts: tuple[int, ...] = field(default=(), compare=False)
    n_null: int = field(default=0, compare=False)

    @classmethod
    def from_counts(cls, counts: Mapping[str | None, int]) -> ColumnCategories:
        """Choose indicators for more than two distinct values, null counting as one."""
        values = tuple(sorted(value for value in counts if value is not None))
        value_counts = tuple(counts[value] for value in values)
        return cls(values, len(counts) > 2, value_counts, counts.get(None, 0))

    def to_counts(self) -> Counter[str | None]:
        """Return the value counts, including null. Inverse of ``from_counts``."""
        return Counter(dict(zip(self.values, self.counts))) + Counter(
            {None: self.n_null}
        )


@dataclass(frozen=True)
class EncodedFeatures:
    """SQL expressions for a table's features, keyed by name and in column order.

    ``columns`` holds the numeric and label-encoded columns. ``indicators`` holds the 0/1 features
    ``<column>_<value>`` of the one-hot encoded columns.
    """

    columns: dict[str, str]
    indicators: dict[str, str]


@dataclass(frozen=True)
class Vocabulary:
    """The categories of a table's string columns. Matching is case- and whitespace-sensitive."""

    columns: Mapping[str, ColumnCategories]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        exclude: Collection[str] = (),
        max_size: int = MAX_VOCABULARY_SIZE,
    ) -> Vocabulary:
        """Fit on all string columns in one pass; raise if distinct values exceed ``max_size``."""
        string_cols = get_string_columns(df, exclude)
        if not string_cols:
            return cls({})
        counts_df = (
            unpivot_string_columns(df, string_cols)
            .groupBy("column_name", "value")
            .count()
        )
        rows = counts_df.limit(max_size + 1).collect()
        if len(rows) > max_size:
            raise ValueError(
                f"the text columns {string_cols} hold over {max_size} distinct values; "
                "exclude ids and free text from encoding"
            )
        counts: dict[str, dict[str | None, int]] = {name: {} for name in string_cols}
        for name, value, n_rows in rows:
            counts[name][value] = n_rows
        return cls(
            {name: ColumnCategories.from_counts(counts[name]) for name in string_cols}
        )

    @classmethod
    def from_table(cls, vocabulary_df: DataFrame, table_name: str) -> Vocabulary:
        """Load one table's vocabulary from the output of ``vocabularies_to_df``."""
        rows_by_column: dict[str, list] = {}
        rows = vocabulary_df.where(col("table_name") == table_name).collect()
        for row in sorted(rows, key=lambda row: row.code):
            rows_by_column.setdefault(row.column_name, []).append(row)
        return cls(
            {
                name: ColumnCategories(
                    values=tuple(row.value for row in rows),
                    one_hot=rows[0].encoding == "one_hot",
                    counts=tuple(row.n_rows for row in rows),
                )
                for name, rows in rows_by_column.items()
            }
        )

    @classmethod
    def from_json(cls, data: Mapping[str, list]) -> Vocabulary:
        """Deserialize the output of ``to_json``."""
        return cls(
            {
                name: ColumnCategories.from_counts(dict(pairs))
                for name, pairs in data.items()
            }
        )

    def to_json(self) -> dict[str, list]:
        """Serialize each column as ``(value, count)`` pairs, including null."""
        return {
            name: list(categories.to_counts().items())
            for name, categories in self.columns.items()
        }

    def merged(self, other: Vocabulary) -> Vocabulary:
        """Return a new vocabulary that sums the value counts of this one and ``other``."""
        counts: defaultdict[str, Counter] = defaultdict(Counter)
        for name, categories in (*self.columns.items(), *other.columns.items()):
            counts[name] += categories.to_counts()
        return Vocabulary(
            {
                name: ColumnCategories.from_counts(totals)
                for name, totals in counts.items()
            }
        )

    def encode(self, df: DataFrame, exclude: Collection[str] = ()) -> EncodedFeatures:
        """Build feature expressions for numeric and string columns, skipping other types.

        A null or unseen value gets a null label code and 0 in every one-hot indicator.
        """
        features = EncodedFeatures({}, {})
        string_cols = get_string_columns(df, exclude)
        for column in df.schema:
            name = column.name
            quoted_name = quote(column.name)
            if name in string_cols:
                categories = self.columns.get(name, ColumnCategories())
                if categories.one_hot:
                    _add_indicators(features.indicators, name, categories)
                else:
                    features.columns[name] = _build_label_encoding_expr(
                        quoted_name, categories
                    )
            elif isinstance(column.dataType, NumericType) and name not in exclude:
                features.columns[name] = f"double({quoted_name})"
        return features


def _build_label_encoding_expr(column_expr: str, categories: ColumnCategories) -> str:
    indexed_values = enumerate(categories.values)
    cases = [
        f"WHEN {text_literal(value)} THEN {code}D" for code, value in indexed_values
    ]
    return f"CASE {column_expr} {' '.join(cases)} END" if cases else "double(NULL)"


def _add_indicators(
    indicators: dict[str, str], column: str, categories: ColumnCategories
) -> None:
    for value in categories.values:
        name = get_indicator_name(column, value)
        if name in indicators:
            raise ValueError(f"two text columns both give the indicator {name!r}")
        indicators[name] = f"IF({quote(column)} = {text_literal(value)}, 1D, 0D)"


def get_indicator_name(column: str, value: str) -> str:
    """Return the one-hot feature name for a column and value."""
    return f"{column}_{value}"


def get_string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns that are not in ``exclude``."""
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]


def unpivot_string_columns(
    df: DataFrame, columns: list[str], keep: Collection[str] = ()
) -> DataFrame:
    """Unpivot string columns into ``column_name`` and ``value``, keeping nulls."""
    return df.unpivot(
        list(keep), [quote(name) for name in columns], "column_name", "value"
    )


def compute_vocabulary_df(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the vocabularies of several tables in the ``vocabularies_to_df`` format.

    Nothing is collected to the driver, so there is no limit on vocabulary size.
    """
    unpivoted_dfs = {
        name: unpivot_string_columns(df, columns)
        for name, df in tables.items()
        if (columns := get_string_columns(df))
    }
    group_cols = ["table_name", "column_name"]
    counts_df = (
        union_with_source_label(unpivoted_dfs, "table_name")
        .groupBy(*group_cols, "value")
        .agg(expr("count(1) AS n_rows"))
    )
    ranked_df = with_running_totals(
        counts_df.withColumn("n", lit(1)), group_cols, [asc_nulls_last("value")], ["n"]
    )
    return ranked_df.where("value IS NOT NULL").selectExpr(
        *counts_df.columns,
        "int(n_so_far - 1) AS code",
        "IF(n_total > 2, 'one_hot', 'label') AS encoding",
        "IF(n_total > 2, concat(column_name, '_', value), column_name) AS feature",
    )


def vocabularies_to_df(
    spark: SparkSession, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Convert vocabularies to a DataFrame for storage, with one row per table, column and value."""
    rows = [
        (table_name, column, value, n_rows, code)
        + (
            ("one_hot", get_indicator_name(column, value))
            if categories.one_hot
            else ("label", column)
        )
        for table_name, vocabulary in vocabularies.items()
        for column, categories in vocabulary.columns.items()
        for code, (value, n_rows) in enumerate(
            zip(categories.values, categories.counts)
        )
    ]
    return create_metadata_df(spark, rows, VOCABULARY_SCHEMA)
