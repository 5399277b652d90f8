"""Model-side jobs over a folder of landed tables.

Each job builds the feature table once (written to a fresh run folder and read
back, which cuts the lineage shared by the evaluation's several branches) and
then runs one walk-forward, fitting or diagnostic operator on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from weekcast.operators.estimators import StandardizedRidge
from weekcast.operators.models import model_spec
from weekcast.plans import training as TR
from weekcast.plans.features import build_features
from weekcast.plans.panel import build_panel, panel_inputs
from weekcast.plans.run import ForecastRun
from weekcast.sources.stages import StageStore
from weekcast.session import fresh_run_dir


def features_table(spark, root: str) -> DataFrame:
    """The feature table of the landed tables in ``root``, written once and read back.

    Panel and features run as one plan (no intermediate snapshot or reports);
    the written table is the starting point of the model job's several branches.
    """
    store = StageStore(spark, fresh_run_dir(spark, "features"))
    panel = build_panel(panel_inputs(spark, root))
    return store.write_and_read(build_features(panel), "features")


def walk_forward_folds_job(spark, root):
    return TR.folds(features_table(spark, root))


def expanding_folds_job(spark, root):
    return TR.folds(features_table(spark, root), expanding=True)


def standardize_by_fold_job(spark, root):
    return TR.standardize_by_fold(features_table(spark, root))


def fold_linear_fits_job(spark, root):
    return TR.fold_fit_table(features_table(spark, root), model_spec("linear"))


def fold_ridge_fits_job(spark, root):
    return TR.fold_fit_table(features_table(spark, root), model_spec("ridge", 20.0))


def fold_lasso_fits_job(spark, root):
    return TR.fold_fit_table(features_table(spark, root), model_spec("lasso", 1.0))


def walk_forward_predictions_job(spark, root):
    return TR.walk_forward_predictions(features_table(spark, root))


def walk_forward_metrics_job(spark, root):
    return TR.walk_forward_metrics(features_table(spark, root))


def fold_diagnostics_job(spark, root):
    return TR.fold_diagnostics(features_table(spark, root))


def zero_baseline_job(spark, root):
    return TR.zero_baseline(features_table(spark, root))


def oos_cutoff_date_job(spark, root):
    return TR.oos_cutoff_date(features_table(spark, root))


def score_with_last_fold_job(spark, root):
    """Writes the predictions table, with target, prediction and model inputs, and returns its predictions."""
    store = StageStore(spark, fresh_run_dir(spark, "score_with_last_fold"))
    saved = store.write_and_read(TR.score_with_last_fold(features_table(spark, root)), "predictions")
    return saved.select(*TR.KEYS, TR.ORDER, TR.TARGET, TR.PREDICTED)


def final_model_fit_job(spark, root):
    """Writes the model table and returns it."""
    store = StageStore(spark, fresh_run_dir(spark, "final_model_fit"))
    return store.write_and_read(TR.final_model_fit(features_table(spark, root)), "model")


def rank_coefficients_job(spark, root):
    return TR.rank_coefficients(TR.final_model_fit(features_table(spark, root)))


def run_metrics_record_job(spark, root):
    """Writes the model table and, in a folder beside it, the run record as JSON; returns the record."""
    store = StageStore(spark, fresh_run_dir(spark, "run_metrics_record"))
    features = features_table(spark, root)
    store.write(TR.final_model_fit(features), "model")
    record = TR.run_metrics_record(features)
    version = store.write(record, "run_metrics", fmt="json")
    return store.read("run_metrics", version, fmt="json", schema=record.schema).select(*record.columns)


def model_comparison_job(spark, root):
    return TR.model_comparison(features_table(spark, root))


def ridge_alpha_sweep_job(spark, root):
    return TR.ridge_alpha_sweep(features_table(spark, root))


def expanding_walk_forward_metrics_job(spark, root):
    return TR.walk_forward_metrics(features_table(spark, root), expanding=True)


def feature_correlations_job(spark, root):
    return TR.feature_correlations(features_table(spark, root))


def top_correlated_pairs_job(spark, root):
    return TR.top_pairs(features_table(spark, root))


def custom_estimator_walk_forward_job(spark, root):
    """Walk-forward with a NumPy ridge estimator (alpha 20) supplied as a plain object factory."""
    return TR.custom_estimator_walk_forward(features_table(spark, root), lambda: StandardizedRidge(20.0))


def latest_week_forecast_job(spark, root):
    run = ForecastRun(spark, root, fresh_run_dir(spark, "latest_week_forecast"))
    run.ensure_features()
    before = run.store.read("features_all")
    return TR.latest_week_forecast(before, TR.final_model_fit(run.store.read("features")))
