"""Stage-by-stage forecasting run with versioned snapshots and resume.

A run lives in one folder.  Each stage writes a new snapshot version there and
the next stage reads the latest complete version, so a stopped run resumes
from its last complete stage, and the dashboard always joins predictions and
panel rows from the same run.

Stages: ``preprocessing`` (panel) -> ``features`` -> ``model`` (predictions,
model table, run metrics, reports) -> ``dashboard``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from weekcast.operators.align import left_enrich
from weekcast.operators.features import output_names, validate_specs
from weekcast.operators.models import FINAL_FOLD, model_spec
from weekcast.operators.windows import series_window
from weekcast.plans import training as TR
from weekcast.plans.features import (BETA_WINDOW, FEATURE_COLUMNS, FEATURE_SPECS, features_before_drop,
                                     run_features_stage)
from weekcast.plans.panel import build_panel, panel_inputs, panel_treatments
from weekcast.plans.weekly import DEFAULT_START, weekly_close_prices, weekly_macro_series
from weekcast.session import fresh_run_dir
from weekcast.sources.stages import StageStore
from weekcast.sources.tables import Tables

DASHBOARD_CONTEXT = ("price", "bench", "gt_interest")
DASHBOARD_COLUMNS = ["security_id", "week", TR.TARGET, TR.PREDICTED, "bench", "price", "gt_interest"]


def train_and_report(store: StageStore, model_type: str = "ridge", alpha: float | None = 20.0,
                     fit_intercept: bool = True, T: int = TR.TRAIN_WINDOW, H: int = TR.HORIZON,
                     expanding: bool = False, features_version: str | None = None,
                     inputs: TR.ModelInputs = TR.INPUTS) -> DataFrame:
    """Evaluate, score, refit and report from the latest (or a pinned) feature snapshot.

    All folds and the final model are fitted once and written (``fold_models``);
    the rest is read from there.  Writes ``predictions`` (every feature row scored with the last fold's
    model, with target and the 20 inputs), ``model`` (the final refit),
    ``run_metrics`` (JSON, a sibling of the model table), ``top_correlated_pairs``
    and ``rank_coefficients``.  Returns the run record.
    """
    spec = model_spec(model_type, alpha, fit_intercept)
    feats = store.read("features", features_version)
    models = store.write_and_read(TR.fits(feats, [spec], T, H, expanding, inputs, final=True), "fold_models")
    store.write(TR.top_pairs(feats, inputs=inputs), "top_correlated_pairs")
    newest = models.groupBy(*TR.KEYS).agg(F.max("fold").alias("fold"))
    store.write(TR.score_rows(feats, models.join(newest, [*TR.KEYS, "fold"]), inputs), "predictions")
    final = store.write_and_read(TR.model_table(models), "model")
    store.write(TR.rank_coefficients(final, inputs), "rank_coefficients")
    record = TR.run_metrics_record(feats, spec, T, H, expanding, inputs, models)
    version = store.write(record, "run_metrics", fmt="json")
    return store.read("run_metrics", version, fmt="json", schema=record.schema).select(*record.columns)


def dashboard_table(store: StageStore, context_columns: Sequence[str] = DASHBOARD_CONTEXT) -> DataFrame:
    """Latest predictions left-joined with the listed panel columns of the same run."""
    preds = store.read("predictions")
    panel = store.read("preprocessing")
    enriched = left_enrich(preds, panel, ["security_id", "week"], context_columns)
    return store.write_and_read(enriched, "dashboard")


@dataclass(frozen=True)
class RunSettings:
    """Everything a run can be told to do otherwise; wrong names fail here, before any work.

    ``treatments`` says how each source becomes weekly.  ``specs`` and ``inputs``
    name the features to make and those to learn from.  For a target other than
    next week's alpha, ``target`` gives its expression, from the window of an
    asset's weeks.
    """

    treatments: dict = field(default_factory=dict)
    specs: Sequence[dict] = tuple(FEATURE_SPECS)
    inputs: TR.ModelInputs = TR.INPUTS
    target: Callable[[WindowSpec], Column] | None = None
    model_type: str = "ridge"
    alpha: float | None = 20.0
    fit_intercept: bool = True
    train_window: int = TR.TRAIN_WINDOW
    horizon: int = TR.HORIZON
    beta_window: int = BETA_WINDOW

    def __post_init__(self):
        panel_treatments(self.treatments)
        validate_specs(self.specs)
        model_spec(self.model_type, self.alpha, self.fit_intercept)
        made = {*FEATURE_COLUMNS[:9], *(name for spec in self.specs for name in output_names(spec))}
        missing = [c for c in self.inputs.features if c not in made]
        if missing:
            raise ValueError(f"no feature spec makes the model inputs {', '.join(missing)}")
        if self.target is None and self.inputs.target != TR.TARGET:
            raise ValueError(f"the target {self.inputs.target} needs an expression")

    @property
    def model(self) -> dict:
        return model_spec(self.model_type, self.alpha, self.fit_intercept)

    def feature_rows(self, panel: DataFrame) -> DataFrame:
        """Every feature row of a panel, with the target, nulls included."""
        rows = features_before_drop(panel, self.specs, self.beta_window)
        if self.target is None:
            return rows
        return rows.withColumn(self.inputs.target, self.target(series_window(TR.KEYS, TR.ORDER)))


class ForecastRun:
    """All stages from the landed tables to the dashboard, skipping stages already complete."""

    def __init__(self, spark: SparkSession, tables_root: str, run_dir: str, settings: RunSettings = RunSettings()):
        self.spark, self.tables_root, self.settings = spark, tables_root, settings
        self.store = StageStore(spark, run_dir)

    def ensure_panel(self) -> None:
        if not self.store.has("preprocessing"):
            inputs = panel_inputs(self.spark, self.tables_root, self.settings.treatments)
            self.store.write(build_panel(inputs), "preprocessing")

    def ensure_features(self) -> None:
        self.ensure_panel()
        if not self.store.has("features"):
            run_features_stage(self.store, self.settings.feature_rows)

    def ensure_model(self) -> None:
        self.ensure_features()
        if not self.store.has("run_metrics"):
            s = self.settings
            train_and_report(self.store, s.model_type, s.alpha, s.fit_intercept, s.train_window, s.horizon,
                             inputs=s.inputs)

    def run(self) -> DataFrame:
        self.ensure_model()
        if not self.store.has("dashboard"):
            dashboard_table(self.store)
        return self.store.read("dashboard")

    def tested_rows(self) -> DataFrame:
        """Every feature row with its target, model inputs and out-of-sample prediction, null where no fold tests it."""
        self.ensure_model()
        s, feats = self.settings, self.store.read("features")
        models = self.store.read("fold_models").filter(F.col("fold") != FINAL_FOLD)
        tested = TR.predict_tests(feats, models, s.train_window, s.horizon, s.inputs).select(
            *TR.KEYS, TR.ORDER, F.col("pred").alias(s.inputs.predicted))
        kept = feats.select(*TR.KEYS, TR.ORDER, s.inputs.target, *s.inputs.features)
        return kept.join(tested, [*TR.KEYS, TR.ORDER], "left")


# Other settings than the shipped ones: next week's return over the benchmark's, from six features.
EXCESS_RETURN = RunSettings(
    treatments={"vol_index": "mean"},
    specs=(
        {"type": "diff", "column": "treasury_10y", "lag": 1},
        {"type": "rolling_mean", "column": "treasury_10y_diff_1", "window": 4},
        {"type": "zscore", "column": "vol_index", "window": 8},
        {"type": "momentum", "column": "price", "window": 4},
        {"type": "lagged_alpha", "column": "alpha", "lags": [1]},
        {"type": "latest_pct_change", "column": "cpi"},
        {"type": "lag", "column": "asset_ret", "lag": 1},
    ),
    inputs=TR.ModelInputs("excess_ret_fwd_1", (
        "treasury_10y_diff_1_rm_4", "vol_index_z_8", "price_mom_4", "alpha_lag1", "cpi_latest_pct_change",
        "asset_ret_lag_1")),
    target=lambda weeks: F.lead(F.col("asset_ret") - F.col("bench_ret")).over(weeks))


def export_series_files(weekly_closes: DataFrame, weekly_macro: DataFrame, path: str) -> DataFrame:
    """Write every weekly series to its own CSV file and return (kind, series, path, rows).

    Each series is one task's data (a few hundred weekly rows), so after
    ``repartition`` by series every series folder holds exactly one file.
    The returned paths come from reading the written files back.
    """
    prices = weekly_closes.select(F.lit("price").alias("kind"), F.col("symbol").alias("series"), "week",
                                  F.col("close").alias("value"))
    macro = weekly_macro.select(F.lit("macro").alias("kind"), F.col("name").alias("series"), "week", "value")
    both = prices.unionByName(macro)
    (both.repartition("kind", "series").sortWithinPartitions("kind", "series", "week")
         .write.partitionBy("kind", "series").option("header", True).csv(path))
    spark = weekly_closes.sparkSession
    back = (spark.read.schema("week date, value double, kind string, series string")
                 .option("header", True).csv(path).withColumn("path", F.input_file_name()))
    return back.groupBy("kind", "series").agg(F.first("path").alias("path"), F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- jobs over a data folder

def _features_store(spark: SparkSession, root: str, name: str) -> StageStore:
    run = ForecastRun(spark, root, fresh_run_dir(spark, name))
    run.ensure_features()
    return run.store


def train_and_report_job(spark: SparkSession, root: str) -> DataFrame:
    return train_and_report(_features_store(spark, root, "train_and_report"))


def dashboard_table_job(spark: SparkSession, root: str) -> DataFrame:
    run = ForecastRun(spark, root, fresh_run_dir(spark, "dashboard_table"))
    return run.run().select(*DASHBOARD_COLUMNS)


def forecast_run_job(spark: SparkSession, root: str) -> DataFrame:
    return ForecastRun(spark, root, fresh_run_dir(spark, "forecast_run")).run()


def custom_config_run_job(spark: SparkSession, root: str, settings: RunSettings = EXCESS_RETURN) -> DataFrame:
    """A whole run under the caller's own settings; returns its feature rows with their out-of-sample predictions."""
    return ForecastRun(spark, root, fresh_run_dir(spark, "custom_config_run"), settings).tested_rows()


def restart_from_latest_stage_job(spark: SparkSession, root: str) -> DataFrame:
    """A run stopped after its panel stage resumes from that snapshot; returns the resumed features."""
    run_dir = fresh_run_dir(spark, "restart_from_latest_stage")
    ForecastRun(spark, root, run_dir).ensure_panel()
    resumed = ForecastRun(spark, root, run_dir)
    resumed.ensure_features()
    return resumed.store.read("features")


def export_series_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return export_series_files(weekly_close_prices(t.bars(), DEFAULT_START),
                               weekly_macro_series(t.macro_observations(), t.macro_catalog()),
                               fresh_run_dir(spark, "export_series_files"))
