"""Walk-forward evaluation, scoring, the final model and the run record.

Inputs are feature rows per asset (``build_features``).  Folds and fits follow
``operators.folds`` and ``operators.models``: one asset is one group, fitted in
a single pass.  What is predicted, and from which columns, is a ``ModelInputs``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.operators.diagnostics import top_correlated_pairs
from weekcast.operators.estimators import walk_forward_custom
from weekcast.operators.windows import by_series
from weekcast.operators.folds import COUNT, ROW, assign_folds, cutoff_rows, fold_count, number_rows, test_fold
from weekcast.operators.models import (FINAL_FOLD, correlations, fit_folds, model_spec, prediction,
                                       regression_metrics, standardization)

KEYS = ["security_id"]
ORDER = "week"
TARGET = "alpha_fwd_1"
TRAIN_WINDOW = 228
HORIZON = 4
DEFAULT_MODEL = {"model_type": "ridge", "alpha": 20.0, "fit_intercept": True}

# Model inputs, in order.
MODEL_FEATURES = [
    "alpha_lag1", "alpha_lag2", "alpha_lag4", "alpha_lag8", "alpha_ma4", "alpha_ma12",
    "policy_rate_latest_pct_change", "treasury_2y_diff_1", "cpi_latest_pct_change", "gt_interest_diff_1",
    "gt_interest_z_16", "price_mom_4", "bench_mom_4", "vol_index_diff_1", "vol_index_rm_4", "bench",
    "vol_norm_mom_4", "price_impact_rm_4", "volatility_diff_1", "hl_range_diff_1",
]


@dataclass(frozen=True)
class ModelInputs:
    """The column to predict and the columns to predict it from, in order."""

    target: str = TARGET
    features: tuple[str, ...] = tuple(MODEL_FEATURES)

    @property
    def predicted(self) -> str:
        return f"pred_{self.target}"


INPUTS = ModelInputs()
PREDICTED = INPUTS.predicted


def default_spec() -> dict:
    return model_spec(DEFAULT_MODEL["model_type"], DEFAULT_MODEL["alpha"], DEFAULT_MODEL["fit_intercept"])


def numbered(features: DataFrame) -> DataFrame:
    return number_rows(by_series(features, KEYS), KEYS, ORDER)


# ----------------------------------------------------------------------------- folds and fits

def folds(features: DataFrame, T: int = TRAIN_WINDOW, H: int = HORIZON, expanding: bool = False) -> DataFrame:
    return assign_folds(numbered(features), KEYS, ORDER, T, H, expanding)


def fits(features: DataFrame, specs: Sequence[dict], T: int = TRAIN_WINDOW, H: int = HORIZON,
         expanding: bool = False, inputs: ModelInputs = INPUTS, **which) -> DataFrame:
    """Fitted models per asset and fold; ``which`` picks the folds (see ``fit_folds``)."""
    return fit_folds(features, KEYS, ORDER, inputs.features, inputs.target, specs, T, H, expanding=expanding, **which)


def standardize_by_fold(features: DataFrame, T: int = TRAIN_WINDOW, H: int = HORIZON,
                        expanding: bool = False, inputs: ModelInputs = INPUTS) -> DataFrame:
    return standardization(fits(features, [default_spec()], T, H, expanding, inputs), KEYS, inputs.features)


def fold_fit_table(features: DataFrame, spec: dict, T: int = TRAIN_WINDOW, H: int = HORIZON) -> DataFrame:
    return fits(features, [spec], T, H).select(*KEYS, "fold", "intercept", "coef")


def test_rows(rows: DataFrame, T: int, H: int) -> DataFrame:
    return rows.withColumn("fold", test_fold(F.col(ROW), F.col(COUNT), T, H)).filter(F.col("fold").isNotNull())


def predict_tests(features: DataFrame, models: DataFrame, T: int = TRAIN_WINDOW, H: int = HORIZON,
                  inputs: ModelInputs = INPUTS, carried: Sequence[str] = ()) -> DataFrame:
    """Out-of-sample rows with ``y`` and ``pred`` from fitted fold models (columns model, alpha and ``carried``)."""
    tests = test_rows(numbered(features), T, H).select(*KEYS, ORDER, "fold", F.col(inputs.target).alias("_y"),
                                                       *inputs.features)
    return tests.join(models, KEYS + ["fold"]).select(
        *KEYS, ORDER, "fold", "model", F.col("reg_alpha").alias("alpha"), F.col("_y").alias("y"),
        prediction(inputs.features).alias("pred"), *carried)


def predictions(features: DataFrame, specs: Sequence[dict], T: int = TRAIN_WINDOW, H: int = HORIZON,
                expanding: bool = False, inputs: ModelInputs = INPUTS) -> DataFrame:
    return predict_tests(features, fits(features, specs, T, H, expanding, inputs), T, H, inputs)


def walk_forward_predictions(features: DataFrame, spec: dict | None = None, T: int = TRAIN_WINDOW,
                             H: int = HORIZON, expanding: bool = False, inputs: ModelInputs = INPUTS) -> DataFrame:
    spec = spec or default_spec()
    return predictions(features, [spec], T, H, expanding, inputs).select(*KEYS, ORDER, "fold", "y", "pred")


def walk_forward_metrics(features: DataFrame, spec: dict | None = None, T: int = TRAIN_WINDOW,
                         H: int = HORIZON, expanding: bool = False, inputs: ModelInputs = INPUTS) -> DataFrame:
    return regression_metrics(walk_forward_predictions(features, spec, T, H, expanding, inputs), KEYS)


def fold_diagnostics(features: DataFrame, spec: dict | None = None, T: int = TRAIN_WINDOW, H: int = HORIZON,
                     expanding: bool = False, inputs: ModelInputs = INPUTS) -> DataFrame:
    """Training R² and coefficient norms of each fold next to its out-of-sample error, to spot unstable folds."""
    models = fits(features, [spec or default_spec()], T, H, expanding, inputs)
    square = (F.col("y") - F.col("pred")) * (F.col("y") - F.col("pred"))
    errors = (predict_tests(features, models, T, H, inputs, carried=("r2_train", "coef"))
              .groupBy(*KEYS, "fold").agg(F.sqrt(F.avg(square)).alias("rmse_oos"), F.first("r2_train").alias("r2_train"),
                                          F.first("coef").alias("coef")))
    total = lambda term: F.aggregate("coef", F.lit(0.0), lambda sum_, b: sum_ + term(b))
    return errors.select(*KEYS, "fold", "r2_train", total(F.abs).alias("coef_l1"),
                         F.sqrt(total(lambda b: b * b)).alias("coef_l2"), "rmse_oos")


def zero_baseline(features: DataFrame, T: int = TRAIN_WINDOW, H: int = HORIZON,
                  inputs: ModelInputs = INPUTS) -> DataFrame:
    """Metrics of predicting 0 on the walk-forward test rows."""
    tests = test_rows(numbered(features), T, H)
    return regression_metrics(tests.select(*KEYS, F.col(inputs.target).alias("y"), F.lit(0.0).alias("pred")), KEYS)


def model_comparison(features: DataFrame, T: int = TRAIN_WINDOW, H: int = HORIZON) -> DataFrame:
    specs = [model_spec("linear"), model_spec("ridge", 20.0), model_spec("lasso", 1.0)]
    fitted = regression_metrics(predictions(features, specs, T, H), KEYS + ["model"])
    zero = zero_baseline(features, T, H).withColumn("model", F.lit("zero"))
    cols = [*KEYS, "model", "r2_oos", "rmse_oos", "n_oos"]
    return fitted.select(*cols).unionByName(zero.select(*cols))


def ridge_alpha_sweep(features: DataFrame, alphas: Sequence[float] = (0.1, 1, 5, 20, 100),
                      T: int = TRAIN_WINDOW, H: int = HORIZON) -> DataFrame:
    specs = [model_spec("ridge", a) for a in alphas]
    m = regression_metrics(predictions(features, specs, T, H), KEYS + ["alpha"])
    w = Window.partitionBy(*KEYS).orderBy(F.asc("rmse_oos"), F.asc("alpha"))
    return m.withColumn("best", F.row_number().over(w) == 1).select(
        *KEYS, "alpha", "r2_oos", "rmse_oos", "n_oos", "best")


def oos_cutoff_date(features: DataFrame, T: int = TRAIN_WINDOW, H: int = HORIZON) -> DataFrame:
    return cutoff_rows(numbered(features), KEYS, ORDER, T, H)


def score_rows(features: DataFrame, last: DataFrame, inputs: ModelInputs = INPUTS,
               keys: Sequence[str] = KEYS) -> DataFrame:
    """Every row of each asset scored with its one model in ``last``."""
    models = last.select(*keys, "intercept", "coef", "mean", "scale")
    scored = features.select(*keys, ORDER, inputs.target, *inputs.features).join(models, list(keys))
    return scored.select(*keys, ORDER, inputs.target, prediction(inputs.features).alias(inputs.predicted),
                         *inputs.features)


def score_with_last_fold(features: DataFrame, spec: dict | None = None, T: int = TRAIN_WINDOW, H: int = HORIZON,
                         expanding: bool = False, inputs: ModelInputs = INPUTS) -> DataFrame:
    """Every feature row scored with its asset's last fold model (most later rows are in-sample)."""
    return score_rows(features, fits(features, [spec or default_spec()], T, H, expanding, inputs, folds="last"), inputs)


def model_table(models: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The final refits among fitted models."""
    return models.filter(F.col("fold") == FINAL_FOLD).select(
        *keys, F.col("model").alias("model_type"), "mean", "scale", "coef", "intercept")


def final_model_fit(features: DataFrame, spec: dict | None = None, T: int = TRAIN_WINDOW,
                    H: int = HORIZON, inputs: ModelInputs = INPUTS) -> DataFrame:
    """Scaler and model refitted on all rows of assets with at least ``T + H`` rows."""
    return model_table(fits(features, [spec or default_spec()], T, H, inputs=inputs, folds="none", final=True))


def rank_coefficients(final: DataFrame, inputs: ModelInputs = INPUTS) -> DataFrame:
    names = F.array(*[F.lit(c) for c in inputs.features])
    long = final.select(*KEYS, F.inline(F.arrays_zip(names.alias("feature"), F.col("coef").alias("coefficient"))))
    w = Window.partitionBy(*KEYS).orderBy(F.desc(F.abs("coefficient")), F.asc("feature"))
    return long.withColumn("rank", F.row_number().over(w)).select(*KEYS, "rank", "feature", "coefficient")


def feature_correlations(features: DataFrame, inputs: ModelInputs = INPUTS) -> DataFrame:
    return correlations(features, KEYS, inputs.features).select(*KEYS, "feature_a", "feature_b", "abs_corr")


def top_pairs(features: DataFrame, top_n: int = 10, inputs: ModelInputs = INPUTS) -> DataFrame:
    return top_correlated_pairs(correlations(features, KEYS, inputs.features), KEYS, top_n)


def latest_week_forecast(before_drop: DataFrame, final: DataFrame) -> DataFrame:
    """Forecast from each asset's newest week with all model inputs present, labelled or not."""
    ready = before_drop.na.drop("any", subset=MODEL_FEATURES)
    newest = ready.groupBy(*KEYS).agg(
        F.max_by(F.struct(*[F.col(c) for c in [ORDER, TARGET, *MODEL_FEATURES]]), F.col(ORDER)).alias("_r"))
    newest = newest.select(*KEYS, "_r.*")
    scored = newest.join(final.select(*KEYS, "mean", "scale", "coef", "intercept"), KEYS)
    return scored.select(*KEYS, ORDER, prediction(MODEL_FEATURES).alias(PREDICTED),
                         F.col(TARGET).isNotNull().alias("labelled"))


def _params_text(spec: dict) -> dict:
    """The model settings as text: strings as they are, other values as JSON."""
    settings = {"type": spec["model"], "alpha": spec["alpha"], "fit_intercept": spec["fit_intercept"]}
    return {k: v if isinstance(v, str) else json.dumps(v) for k, v in settings.items()}


def run_metrics_record(features: DataFrame, spec: dict | None = None, T: int = TRAIN_WINDOW, H: int = HORIZON,
                       expanding: bool = False, inputs: ModelInputs = INPUTS,
                       models: DataFrame | None = None) -> DataFrame:
    """One record per asset with folds: metrics, baseline and the run's settings.

    ``models`` are the fold models when they have been fitted already.
    """
    spec = spec or default_spec()
    if models is None:
        models = fits(features, [spec], T, H, expanding, inputs)
    wf = regression_metrics(predict_tests(features, models, T, H, inputs), KEYS)
    zero = zero_baseline(features, T, H, inputs)
    n_rows = features.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_rows"))
    cutoff = oos_cutoff_date(features, T, H)
    metric = lambda p: F.struct(F.col(f"{p}.r2_oos").alias("r2_oos"), F.col(f"{p}.rmse_oos").alias("rmse_oos"),
                                F.col(f"{p}.n_oos").alias("n_oos"))
    joined = (wf.alias("wf").join(zero.alias("zb"), KEYS).join(n_rows, KEYS).join(cutoff, KEYS))
    params = F.create_map(*[x for k, v in _params_text(spec).items() for x in (F.lit(k), F.lit(v))])
    return joined.select(
        *KEYS, metric("wf").alias("walk_forward"), metric("zb").alias("zero_baseline"),
        F.lit(spec["model"]).alias("model_type"), params.alias("model_params"),
        F.col("n_rows").cast("bigint"), F.lit(T).cast("int").alias("train_window"),
        F.lit(H).cast("int").alias("horizon"),
        F.array(*[F.lit(c) for c in inputs.features]).alias("features_used"),
        F.lit(inputs.target).alias("target_col"), F.lit(inputs.predicted).alias("predicted_col"),
        F.date_format("cutoff_week", "yyyy-MM-dd").alias("oos_cutoff_date"))


def custom_estimator_walk_forward(features: DataFrame, factory, T: int = TRAIN_WINDOW, H: int = HORIZON,
                                  expanding: bool = False, inputs: ModelInputs = INPUTS) -> DataFrame:
    """Walk-forward predictions from any estimator with ``fit``/``predict``."""
    return walk_forward_custom(features, KEYS, ORDER, inputs.features, inputs.target, factory, T, H, expanding)
