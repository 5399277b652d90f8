"""Feature table: returns, 52-row beta, residual alpha, the next-week target and configured features.

All windows run per asset over panel rows ordered by week (rows, not weeks,
count).  They share one partitioning and one ordering, so the whole feature
block costs a single shuffle and sort of the panel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.operators.align import skip_warmup
from weekcast.operators.diagnostics import null_counts, row_nulls
from weekcast.operators.features import apply_feature_specs, validate_specs
from weekcast.operators.windows import by_series
from weekcast.plans.assets import add_returns_beta_alpha
from weekcast.plans.panel import build_panel, panel_inputs
from weekcast.session import fresh_run_dir
from weekcast.sources.stages import StageStore

KEYS = ["security_id"]
ORDER = "week"
BETA_WINDOW = 52
WARMUP_ROWS = 52

# The configured feature specs, in the order they are applied.
FEATURE_SPECS = [
    {"type": "diff", "column": "gt_interest", "lag": 1},
    {"type": "rolling_mean", "column": "gt_interest", "window": 4},
    {"type": "zscore", "column": "gt_interest", "window": 16},
    {"type": "momentum", "column": "price", "window": 4},
    {"type": "momentum", "column": "bench", "window": 4},
    {"type": "diff", "column": "vol_index", "lag": 1},
    {"type": "rolling_mean", "column": "vol_index", "window": 4},
    {"type": "latest_pct_change", "column": "cpi", "eps": 1e-8},
    {"type": "diff", "column": "treasury_10y", "lag": 1},
    {"type": "diff", "column": "treasury_2y", "lag": 1},
    {"type": "latest_pct_change", "column": "policy_rate", "eps": 1e-8},
    {"type": "lagged_alpha", "column": "alpha", "lags": [1, 2, 4, 8], "mas": [4, 12]},
    {"type": "diff", "column": "hl_range", "lag": 1},
    {"type": "rolling_mean", "column": "hl_range", "window": 4},
    {"type": "zscore", "column": "hl_range", "window": 8},
    {"type": "diff", "column": "vol_norm", "lag": 1},
    {"type": "rolling_mean", "column": "vol_norm", "window": 4},
    {"type": "zscore", "column": "vol_norm", "window": 8},
    {"type": "momentum", "column": "vol_norm", "window": 4},
    {"type": "diff", "column": "price_impact", "lag": 1},
    {"type": "rolling_mean", "column": "price_impact", "window": 4},
    {"type": "zscore", "column": "price_impact", "window": 8},
    {"type": "diff", "column": "volatility", "lag": 1},
    {"type": "rolling_mean", "column": "volatility", "window": 4},
    {"type": "zscore", "column": "volatility", "window": 8},
]

# Columns of the feature table, in order.
FEATURE_COLUMNS = [
    "security_id", "week", "price", "bench", "asset_ret", "bench_ret", "beta_roll", "alpha", "alpha_fwd_1",
    "gt_interest_diff_1", "gt_interest_rm_4", "gt_interest_z_16", "price_mom_4", "bench_mom_4",
    "vol_index_diff_1", "vol_index_rm_4", "cpi_latest_pct_change", "policy_rate_latest_pct_change",
    "treasury_10y_diff_1", "treasury_2y_diff_1", "alpha_lag1", "alpha_lag2", "alpha_lag4", "alpha_lag8",
    "alpha_ma4", "alpha_ma12", "hl_range_diff_1", "hl_range_rm_4", "hl_range_z_8", "vol_norm_diff_1",
    "vol_norm_rm_4", "vol_norm_z_8", "vol_norm_mom_4", "price_impact_diff_1", "price_impact_rm_4",
    "price_impact_z_8", "volatility_diff_1", "volatility_rm_4", "volatility_z_8",
]


# A type that the configured specs do not use, and a spec that reads what another one has made.
CHAINED_SPECS = [
    {"type": "lag", "column": "price", "lag": 1},
    {"type": "rolling_mean", "column": "gt_interest_diff_1", "window": 4},
]


def features_before_drop(panel: DataFrame, specs=FEATURE_SPECS, beta_window: int = BETA_WINDOW) -> DataFrame:
    """Every feature row of the panel, nulls included (warm-up rows and the unlabelled last row)."""
    return series_features(by_series(panel, KEYS), KEYS, specs, beta_window)


def series_features(rows: DataFrame, keys, specs=FEATURE_SPECS, beta_window: int = BETA_WINDOW) -> DataFrame:
    """Every feature row of panel rows that lie by asset; ``keys`` tell one series from another."""
    validate_specs(specs)
    rows = rows.withColumn("gt_interest", F.col("gt_interest").cast("double"))
    rows = add_returns_beta_alpha(rows, beta_window, keys, ORDER)
    before = set(rows.columns)
    rows = apply_feature_specs(rows, specs, keys, ORDER)
    usual = [*[k for k in keys if k not in FEATURE_COLUMNS], *[c for c in FEATURE_COLUMNS if c in rows.columns]]
    return rows.select(*usual, *[c for c in rows.columns if c not in before and c not in usual])


def build_features(panel: DataFrame, specs=FEATURE_SPECS) -> DataFrame:
    """The feature table: complete rows only."""
    return features_before_drop(panel, specs).na.drop("any")


def feature_null_counts(before_drop: DataFrame) -> DataFrame:
    return null_counts(before_drop, before_drop.columns)


def null_rows_report(before_drop: DataFrame, warmup: int = WARMUP_ROWS) -> DataFrame:
    # rows are counted with their null columns' names alone, not with every value
    nulls = row_nulls(before_drop, KEYS + [ORDER], before_drop.columns)
    return skip_warmup(nulls, KEYS, ORDER, warmup).filter(F.col("num_nans") > 0)


def run_features_stage(store: StageStore, rows_of: Callable[[DataFrame], DataFrame] = features_before_drop,
                       panel_version: str | None = None) -> DataFrame:
    """Read the latest complete panel (or a pinned one), write reports and a new feature snapshot.

    The feature rows before the complete-row filter are written once
    (``features_all``); the null reports and the feature table are read from
    that snapshot, so the window pipeline runs a single time.  ``rows_of`` makes
    the feature rows of a panel.
    """
    panel = store.read("preprocessing", panel_version)
    before = store.write_and_read(rows_of(panel), "features_all")
    store.write(feature_null_counts(before), "feature_null_counts")
    store.write(null_rows_report(before), "null_rows_report")
    return store.write_and_read(before.na.drop("any"), "features")


# ---------------------------------------------------------------- jobs over a data folder

def _panel(spark: SparkSession, root: str) -> DataFrame:
    return build_panel(panel_inputs(spark, root))


def build_features_job(spark: SparkSession, root: str) -> DataFrame:
    store = StageStore(spark, fresh_run_dir(spark, "build_features"))
    store.write(_panel(spark, root), "preprocessing")
    return run_features_stage(store)


def apply_feature_specs_job(spark: SparkSession, root: str) -> DataFrame:
    """The configured specs, a lag and a mean over an earlier spec's output, applied to the panel; every row kept."""
    panel = _panel(spark, root).withColumn("gt_interest", F.col("gt_interest").cast("double"))
    rows = add_returns_beta_alpha(panel, BETA_WINDOW, KEYS, ORDER)
    return apply_feature_specs(rows, FEATURE_SPECS + CHAINED_SPECS, KEYS, ORDER)


def feature_null_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_null_counts(features_before_drop(_panel(spark, root)))


def null_rows_report_job(spark: SparkSession, root: str) -> DataFrame:
    return null_rows_report(features_before_drop(_panel(spark, root)))
