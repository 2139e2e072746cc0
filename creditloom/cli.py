"""Command-line interface with one subcommand per job and the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from creditloom.boosting import Settings
from creditloom.jobs import (
    audits,
    cleaning,
    evaluation,
    features,
    ingest,
    matrix,
    refresh,
    scoring,
    screening,
    selection,
    streams,
    training,
)
from creditloom.runtime import start_session

JOBS = (
    ingest.infer_source_schemas,
    ingest.load_source_files,
    ingest.application_csv_ingest,
    ingest.application_csv_rejects,
    ingest.csv_schema_inference,
    ingest.application_upsert,
    cleaning.application_clean,
    cleaning.bureau_credit_ratios,
    cleaning.previous_clean,
    cleaning.card_month_ratios,
    cleaning.cleaning_rule_counts,
    features.application_features,
    features.bureau_features,
    features.previous_features,
    features.pos_cash_features,
    features.installment_features,
    features.credit_card_features,
    features.bureau_balance_rollup,
    features.bureau_balance_by_applicant,
    features.pos_latest_term,
    features.category_vocabulary,
    features.encode_new_applications,
    features.schema_driven_rollup,
    matrix.feature_matrix,
    matrix.build_in_stages,
    matrix.debug_build_shapes,
    matrix.feature_catalog,
    matrix.feature_safe_names,
    refresh.refresh_installment_features,
    refresh.refresh_feature_matrix,
    audits.source_table_profile,
    audits.approx_distinct_profile,
    audits.source_key_audit,
    audits.bureau_missing_ranked,
    audits.bureau_features_most_missing,
    audits.loan_features_missing,
    audits.infinite_row_audit,
    audits.boxplot_by_label,
    audits.boxplot_outliers,
    audits.category_profile,
    audits.history_coverage,
    audits.approx_applicant_medians,
    screening.feature_health_profile,
    screening.feature_target_correlation,
    screening.train_test_feature_shift,
    screening.single_feature_auc,
    screening.approx_feature_auc,
    screening.approx_feature_quartiles,
    screening.feature_correlation_matrix,
    screening.correlated_feature_pairs,
    screening.approx_correlated_pairs,
    screening.correlated_feature_groups,
    selection.build_and_select_features,
    selection.debug_main_run,
    selection.select_from_saved_stages,
    selection.prune_correlated_features,
    selection.feature_importance,
    selection.prune_until_stable,
    training.holdout_split,
    training.kfold_assignment,
    training.holdout_model_scores,
    training.early_stopping_curve,
    training.history_block_value,
    training.cross_validate_scores,
    training.fold_learning_curves,
    training.tune_model_settings,
    scoring.blend_scores_to_csv,
    scoring.score_test_submission,
    scoring.score_saved_matrix,
    scoring.train_from_saved_matrix,
    scoring.explain_applicant_scores,
    scoring.submit_from_source_files,
    scoring.score_new_applications,
    evaluation.score_auc,
    evaluation.score_auc_by_segment,
    evaluation.score_roc_curve,
    streams.stream_application_intake,
    streams.stream_application_scoring,
    streams.stream_installment_features,
    streams.stream_pos_latest_term,
    streams.stream_bureau_status_shares,
    streams.stream_card_ratio_audit,
)

_BOOLEAN_FLAG = {"action": argparse.BooleanOptionalAction}

# Keyword arguments for ``add_argument``, keyed by job parameter name.
_OPTIONS = {
    "output_dir": {
        "required": True,
        "help": "folder for the job's tables, files and reports",
    },
    "model_dir": {
        "help": "folder of a saved scorer; without it a model is fitted first"
    },
    "delivery_dir": {"help": "folder with the rows that the data folder has gained"},
    "delivery_id": {
        "help": "name under which the delivery counts once, such as its month"
    },
    "candidates": {"type": json.loads, "help": "JSON list of changes to the settings"},
    "interval": {"help": "keep running and poll this often, such as '1 minute'"},
    "n_folds": {"type": int, "help": "number of cross-validation folds"},
    "top": {"type": int, "help": "length of the list"},
    "outlier_ids": {
        "type": int,
        "nargs": "*",
        "help": "earlier applications to leave out",
    },
    "schemas": {
        "type": lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        "help": "JSON file of DDL schemas by table; the types of other tables are inferred",
    },
    "debug": {**_BOOLEAN_FLAG, "help": "use only the first 30,000 rows of each table"},
    "single_file": {**_BOOLEAN_FLAG, "help": "write the predictions as one file"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with subcommands generated from the signatures and docstrings of ``JOBS``."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Run a credit-risk job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=docstring
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input_dir", help="folder that holds the job's input")
        subparser.add_argument(
            "--result", help="write the returned table to this new Parquet folder"
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
            option = _OPTIONS.get(name) or _build_settings_option(parameter.default)
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **option
            )
    return parser


def _build_settings_option(defaults: Settings) -> dict:
    return {
        "type": partial(_changed, defaults),
        "help": "such as max_rounds=500,patience=50",
    }


def _changed(settings: Settings, text: str) -> Settings:
    overrides = (override.split("=") for override in text.split(","))
    try:
        return replace(
            settings, **{name: json.loads(value) for name, value in overrides}
        )
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result to Parquet or print a preview."""
    options = vars(build_parser().parse_args(argv))
    job, input_dir, result_dir = (
        options.pop(name) for name in ("job", "input_dir", "result")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    result_df = job(start_session(job.__name__), input_dir, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=False)
