"""Jobs that build the feature matrix, in one run or in resumable stages, and name its columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from creditloom.functions.names import (
    find_name_collisions,
    sanitize_name,
    build_safe_name_map,
)
from creditloom.operators.cleaning import union_with_source_label
from creditloom.operators.feature_table import FeatureTable
from creditloom.plans.matrix import (
    FEATURE_GROUPS,
    FeatureMatrix,
    build_feature_catalog,
    build_feature_group,
    build_empty_feature_groups,
    join_feature_groups,
)
from creditloom.runtime import run_in_parallel, create_metadata_df
from creditloom.sources.output import JobOutput
from creditloom.sources.saved_matrix import read_feature_matrix
from creditloom.sources.schemas import SOURCE_TABLES
from creditloom.sources.stages import Stages
from creditloom.sources.storage import HadoopStorage
from creditloom.sources.tables import (
    SourceTables,
    get_input_fingerprints,
    get_table_path,
)

MATRIX_TABLE = "matrix"
DEBUG_ROWS = 30_000


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    debug: bool = False,
) -> DataFrame:
    """Build and save the applicant feature matrix, and return its non-null values."""
    matrix, _ = _build_and_save_matrix(spark, data_dir, output_dir, debug)
    return matrix.long()


def debug_build_shapes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the build on the first 30,000 rows of each table and return each stage's shape."""
    _, shapes_df = _build_and_save_matrix(spark, data_dir, output_dir, debug=True)
    return shapes_df


def _build_and_save_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None, debug: bool
) -> tuple[FeatureTable, DataFrame]:
    """Save the matrix, then count and return the saved table so the join runs only once."""
    output = JobOutput(spark, output_dir)
    matrix = build_matrix(spark, data_dir, debug)
    output.save_features(MATRIX_TABLE, matrix.table)
    saved_matrix = output.load_features(MATRIX_TABLE)
    return saved_matrix, _report_shapes(
        output, {**matrix.blocks, MATRIX_TABLE: saved_matrix}
    )


def build_matrix(
    spark: SparkSession, data_dir: str, debug: bool = False
) -> FeatureMatrix:
    """Build the matrix from ``data_dir``, using only the first rows of each table in debug mode."""
    sources = SourceTables.in_folder(spark, data_dir)
    return FeatureMatrix.build(sources.first_rows(DEBUG_ROWS) if debug else sources)


def load_or_build_matrix(
    spark: SparkSession,
    input_dir: str,
    debug: bool = False,
    report_to: JobOutput | None = None,
) -> FeatureTable:
    """Build the matrix if ``input_dir`` contains source tables, otherwise load a saved matrix.

    Debug mode requires source tables and reports the shape of each feature group.
    """
    if not any(
        HadoopStorage(spark).exists(get_table_path(input_dir, table))
        for table in SOURCE_TABLES
    ):
        if debug:
            raise ValueError(
                f"a debug run cuts the source tables, but {input_dir} holds none"
            )
        return read_feature_matrix(spark, input_dir)
    matrix = build_matrix(spark, input_dir, debug)
    if debug and report_to:
        _report_shapes(report_to, matrix.blocks)
    return matrix.table


def build_in_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the matrix in resumable stages and return a summary of each stage.

    Each feature group is saved too. A rerun with the same output directory skips completed
    stages and flags them as ``reused``.
    """
    stages = open_stages(spark, data_dir, output_dir)
    summaries = {
        stage: stages.output.count_features(stage).selectExpr(
            f"{stage in stages.reused} AS reused", "*"
        )
        for stage in save_stages(SourceTables.in_folder(spark, data_dir), stages)
    }
    return union_with_source_label(summaries, "stage")


def open_stages(spark: SparkSession, data_dir: str, output_dir: str | None) -> Stages:
    """Open the stage checkpoints in ``output_dir``, valid as long as ``data_dir`` is unchanged."""
    return Stages(
        JobOutput(spark, output_dir), inputs=get_input_fingerprints(spark, data_dir)
    )


def save_blocks(
    sources: SourceTables, stages: Stages, blocks: Sequence[str] = FEATURE_GROUPS
) -> dict[str, FeatureTable]:
    """Build and save unfinished feature groups in parallel, and return all the saved tables."""

    def save_group(group_name: str) -> FeatureTable:
        return stages.features(
            group_name, lambda: build_feature_group(group_name, sources)
        )

    return run_in_parallel(sources.spark, save_group, blocks)


def save_stages(sources: SourceTables, stages: Stages) -> dict[str, FeatureTable]:
    """Save and return the six feature groups and the joined matrix, reusing completed stages."""
    feature_groups = save_blocks(sources, stages)
    tables = feature_groups | {
        MATRIX_TABLE: stages.features(
            MATRIX_TABLE, lambda: join_feature_groups(feature_groups)
        )
    }
    _report_shapes(stages.output, tables)
    return tables


def _report_shapes(output: JobOutput, tables: Mapping[str, FeatureTable]) -> DataFrame:
    row_counts = run_in_parallel(
        output.spark, lambda stage: tables[stage].frame.count(), tables
    )
    shapes = [
        {"stage": stage, "n_rows": row_counts[stage], "n_features": len(table.names)}
        for stage, table in tables.items()
    ]
    output.report("stage_shapes", shapes)
    rows = [tuple(shape.values()) for shape in shapes]
    return create_metadata_df(
        output.spark, rows, "stage string, n_rows bigint, n_features int"
    )


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List features in matrix order, which determines which of a correlated pair is kept."""
    return build_feature_catalog(
        build_empty_feature_groups(SourceTables.in_folder(spark, data_dir))
    )


def feature_safe_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the mapping from features to unique column names of letters, digits and underscores."""
    names = join_feature_groups(
        build_empty_feature_groups(SourceTables.in_folder(spark, data_dir))
    ).names
    collisions = find_name_collisions(names)
    safe_name_map = build_safe_name_map(names)
    rows = [
        (name, position, sanitize_name(name), name in collisions, safe_name_map[name])
        for position, name in enumerate(names, 1)
    ]
    schema = "feature string, position int, plain_name string, clashes boolean, safe_name string"
    return JobOutput(spark, output_dir).save_table(
        "safe_names", create_metadata_df(spark, rows, schema)
    )
