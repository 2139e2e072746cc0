"""Read and write CSV files with a header, using a declared or inferred schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from creditloom.functions.csv_fields import field_class, present
from creditloom.functions.quoting import quote, text_literal
from creditloom.runtime import create_metadata_df, union_all
from creditloom.sources.storage import HadoopStorage

# RFC 4180: embedded quotes are doubled and whitespace is significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files up to this size fit in a single task, so they are not worth splitting.
LARGE_FILE_BYTES = 32 * 2**20

_VALUE_TYPES = ("missing", "integer", "decimal", "text")


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV file or directory and lowercase the column names.

    Without a schema, types are inferred from all rows. Reading fails on a header mismatch,
    a wrong field count, or a value that cannot be cast to its column's type.
    """
    strings_df = _read_normalized_strings(spark, path)
    if schema is None:
        types = dict(
            _infer_column_types(strings_df)
            .select("column_name", "inferred_type")
            .collect()
        )
    else:
        types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        if list(types) != strings_df.columns:
            raise ValueError(
                f"the header of {path} is {strings_df.columns}, but should be {list(types)}"
            )
    return strings_df.selectExpr(
        *(_strict_cast(name, types[name]) for name in strings_df.columns)
    )


def infer_types(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``compute_type_stats`` result that ``read_csv`` uses for schema inference."""
    return _infer_column_types(_read_normalized_strings(spark, path))


def _infer_column_types(strings_df: DataFrame) -> DataFrame:
    """Infer column types, counting infinity literals (which ``write_csv`` can emit) as decimals."""
    fields_expr = "transform(array(*), f -> IF(f RLIKE '(?i)^[+-]?inf(inity)?$', '0.0', f)) AS fields"
    return compute_type_stats(strings_df.selectExpr(fields_expr), strings_df.columns)


def _read_normalized_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, with lowercase names and missing values as null."""
    raw_df = _read_raw_strings(spark, path)
    return raw_df.selectExpr(
        *(f"{present(quote(c))} AS {quote(c.lower())}" for c in raw_df.columns)
    )


def _read_raw_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, splitting large files across tasks where that is safe.

    Spark supports multiline values only when a single task reads the whole file. Large files are
    therefore first scanned for lines with an odd number of quotes, which indicate such a value.
    Only the large files that contain one are left unsplit.
    """
    options = {**_CSV_OPTIONS, "enforceSchema": False, "mode": "FAILFAST"}
    unsplit_df = spark.read.csv(path, multiLine=True, **options)
    if HadoopStorage(spark).size(path) <= LARGE_FILE_BYTES:
        return unsplit_df
    is_large = f"_metadata.file_size > {LARGE_FILE_BYTES}"
    has_unbalanced_quotes = """(length(value) - length(replace(value, '"'))) % 2 = 1"""
    unbalanced_lines_df = spark.read.text(path).where(
        f"{is_large} AND {has_unbalanced_quotes}"
    )
    multiline_files = (
        unbalanced_lines_df.select("_metadata.file_path").distinct().collect()
    )
    is_splittable = F.expr(is_large) & ~col("_metadata.file_path").isin(
        [f for (f,) in multiline_files]
    )
    split_df = spark.read.csv(path, unsplit_df.schema, **options)
    return union_all(split_df.where(is_splittable), unsplit_df.where(~is_splittable))


def _strict_cast(name: str, data_type: str) -> str:
    column = quote(name)
    error_expr = (
        f"raise_error(concat({text_literal(f'{name} is no {data_type}: ')}, {column}))"
    )
    cast_expr = f"coalesce(try_cast({column} AS {data_type}), {error_expr})"
    return f"IF({column} IS NULL, NULL, {cast_expr}) AS {quote(name)}"


def compute_type_stats(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count the missing, integer, decimal and text values at each position of ``fields``.

    A column with any text is inferred as 'string'. It is 'bigint' only if it contains integers
    and no decimal or missing values, and 'double' otherwise.
    """
    exploded_df = df.selectExpr("posexplode(fields) AS (at, field)")
    classified_df = exploded_df.selectExpr(
        "at + 1 AS position", f"{field_class('field')} AS class"
    )
    count_exprs = {
        f"n_{name}": F.expr(f"count_if(class = '{name}')") for name in _VALUE_TYPES
    }
    counts_df = classified_df.groupBy("position").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    schema = "position int, column_name string"
    columns_df = create_metadata_df(df.sparkSession, enumerate(column_names, 1), schema)
    inferred_type_expr = """CASE WHEN n_text > 0 THEN 'string'
                      WHEN n_integer > 0 AND n_missing + n_decimal = 0 THEN 'bigint'
                      ELSE 'double' END AS inferred_type"""
    stats_df = columns_df.join(counts_df, "position", "left").fillna(
        0, list(count_exprs)
    )
    return stats_df.selectExpr("*", inferred_type_expr)


def write_csv(
    frame: DataFrame, path: str, single_file: bool = False, mode: str = "error"
) -> None:
    """Write a directory of UTF-8 CSV files with an uppercase header and nulls as empty fields.

    ``single_file`` repartitions the output to one partition, so use it only for small results.
    """
    renamed_df = frame.toDF(*(name.upper() for name in frame.columns))
    writer = (renamed_df.repartition(1) if single_file else renamed_df).write
    writer.options(**_CSV_OPTIONS).mode(mode).csv(path)
