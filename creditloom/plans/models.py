"""Training, validation and scoring of the credit default models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from creditloom.boosting import Fit, Fitted, Settings, train, with_scores
from creditloom.functions.splits import assign_fold, in_holdout
from creditloom.operators.feature_table import FeatureTable
from creditloom.plans.applications import IS_TEST, IS_TRAIN
from creditloom.sources.schemas import APPLICANT_KEY, TARGET_COL

HOLDOUT_SEEDS = (0, 1)
FOLD_SEED = 55

# Fold count, maximum boosting rounds and early stopping patience for each training mode.
HOLDOUT_SETTINGS = Settings(max_rounds=10_000, patience=100)
VALIDATION_FOLDS = 10
VALIDATION_SETTINGS = Settings(max_rounds=5_000, patience=200)
SUBMISSION_FOLDS = 5
SUBMISSION_SETTINGS = Settings(max_rounds=10_000, patience=150)

# Default hyperparameter search grid.
PARAM_GRID = tuple(
    {"learning_rate": learning_rate, "max_leaves": max_leaves}
    for learning_rate in (0.1, 0.05)
    for max_leaves in (7, 15, 31)
)


def build_validation_predicate(seed: int = HOLDOUT_SEEDS[0]) -> str:
    """Build a SQL predicate that selects the 25% of applicants held out for validation."""
    return in_holdout(APPLICANT_KEY, seed)


def build_fold_expr(n_folds: int) -> str:
    """Build a SQL expression for an applicant's 1-based fold number."""
    return assign_fold(APPLICANT_KEY, n_folds, FOLD_SEED)


def fit_holdout_models(
    matrix: FeatureTable,
    settings: Settings,
    seeds: Sequence[int],
    with_train_auc: bool = False,
) -> list[Fitted]:
    """Fit one model per seed, each on its own 75/25 split of the training applicants."""
    fit_specs = [Fit(build_validation_predicate(seed)) for seed in seeds]
    return train(
        matrix.where(IS_TRAIN), TARGET_COL, fit_specs, settings, with_train_auc
    )


def fit_default_model(
    matrix: FeatureTable, settings: Settings, with_train_auc: bool = False
) -> Fitted:
    """Fit a single model on the first holdout split."""
    return fit_holdout_models(matrix, settings, HOLDOUT_SEEDS[:1], with_train_auc)[0]


def fit_feature_sets(
    matrix: FeatureTable, feature_sets: Mapping[str, Sequence[str]], settings: Settings
) -> dict[str, Fitted]:
    """Fit one model per named feature set, all on the first holdout split."""
    fit_specs = [
        Fit(build_validation_predicate(), features)
        for features in feature_sets.values()
    ]
    return dict(
        zip(
            feature_sets, train(matrix.where(IS_TRAIN), TARGET_COL, fit_specs, settings)
        )
    )


def fit_param_grid(
    matrix: FeatureTable, param_grid: Sequence[Mapping[str, float]], settings: Settings
) -> list[Fitted]:
    """Fit one model per set of hyperparameter overrides, all on the first holdout split."""
    fit_specs = [
        Fit(build_validation_predicate(), changes=overrides) for overrides in param_grid
    ]
    return train(matrix.where(IS_TRAIN), TARGET_COL, fit_specs, settings)


def fit_cv_models(
    matrix: FeatureTable, n_folds: int, settings: Settings, with_train_auc: bool = False
) -> list[Fitted]:
    """Fit one model per fold, training on the other folds and early stopping on the held-out one.

    The held-out fold is used both to select the best round and to evaluate the model, so its
    AUC is slightly optimistic.
    """
    fit_specs = [
        Fit(f"{build_fold_expr(n_folds)} = {fold}") for fold in range(1, n_folds + 1)
    ]
    return train(
        matrix.where(IS_TRAIN), TARGET_COL, fit_specs, settings, with_train_auc
    )


def predict_out_of_fold(
    matrix: FeatureTable, fold_models: Sequence[Fitted]
) -> DataFrame:
    """Return each training applicant's ``fold`` and out-of-fold ``score``."""
    scored_df, score_cols = predict_per_model(matrix.where(IS_TRAIN), fold_models)
    fold_expr = build_fold_expr(len(fold_models))
    oof_score_expr = f"element_at(array({', '.join(score_cols)}), {fold_expr}) AS score"
    return scored_df.selectExpr(
        APPLICANT_KEY, TARGET_COL, f"{fold_expr} AS fold", oof_score_expr
    )


def predict_test_ensemble(
    matrix: FeatureTable, fold_models: Sequence[Fitted]
) -> DataFrame:
    """Return each test applicant's ``score_<fold>`` per model, and their mean as ``target``."""
    scored_df, score_cols = predict_per_model(matrix.where(IS_TEST), fold_models)
    return scored_df.selectExpr(
        APPLICANT_KEY,
        *score_cols,
        f"({' + '.join(score_cols)}) / {len(score_cols)} AS {TARGET_COL}",
    )


def predict_per_model(
    table: FeatureTable, fitted_models: Sequence[Fitted]
) -> tuple[DataFrame, list[str]]:
    """Return the row IDs with a ``score_<n>`` column per model, and the score column names."""
    models_by_col = {
        f"score_{index}": fitted.model for index, fitted in enumerate(fitted_models, 1)
    }
    return with_scores(table, models_by_col), list(models_by_col)


def get_model_summary(fitted: Fitted) -> dict[str, float | None]:
    """Return a model's best round and validation AUC for reporting."""
    return {"best_round": fitted.best.n_rounds, "valid_auc": fitted.best.valid_auc}
