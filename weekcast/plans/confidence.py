"""How far the forecasts can be trusted, and what each of their inputs is worth."""

from __future__ import annotations

import hashlib
import math
from bisect import insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.operators.models import regression_metrics
from weekcast.operators.penalties import fit_chosen_penalties
from weekcast.plans import training as TR
from weekcast.plans.model_jobs import features_table
from weekcast.plans.run import ForecastRun
from weekcast.session import fresh_run_dir, ship_with_tasks
from weekcast.sources.stages import StageStore

PENALTIES = (0.1, 1.0, 5.0, 20.0, 100.0)

#: Kinds of model inputs.
FEATURE_GROUPS = {
    "alpha": tuple(c for c in TR.MODEL_FEATURES if c.startswith("alpha_")),
    "market": ("policy_rate_latest_pct_change", "treasury_2y_diff_1", "cpi_latest_pct_change", "vol_index_diff_1",
               "vol_index_rm_4", "bench", "bench_mom_4"),
    "momentum": ("price_mom_4",),
    "liquidity": ("vol_norm_mom_4", "price_impact_rm_4", "volatility_diff_1", "hl_range_diff_1"),
    "search": ("gt_interest_diff_1", "gt_interest_z_16"),
}


# ----------------------------------------------------------------------------- honest penalties

def nested_penalty_choice(features: DataFrame, store: StageStore, penalties: Sequence[float] = PENALTIES,
                          inputs: TR.ModelInputs = TR.INPUTS) -> DataFrame:
    """Per asset and fold: the ridge penalty its training rows ask for, its error there and on the test rows.

    Writes the out-of-sample predictions and, per asset, their metrics over all folds.
    """
    models = fit_chosen_penalties(features, TR.KEYS, TR.ORDER, inputs.features, inputs.target, penalties,
                                  TR.TRAIN_WINDOW, TR.HORIZON)
    tested = store.write_and_read(TR.predict_tests(features, models, inputs=inputs, carried=("loo_rmse",)), "predictions")
    store.write(regression_metrics(tested, TR.KEYS), "run_metrics", fmt="json")
    square = (F.col("y") - F.col("pred")) * (F.col("y") - F.col("pred"))
    return tested.groupBy(*TR.KEYS, "fold").agg(F.first("alpha").alias("alpha"), F.first("loo_rmse").alias("loo_rmse"),
                                                F.sqrt(F.avg(square)).alias("rmse_oos"))


# ----------------------------------------------------------------------------- ranges of single forecasts

def _width(errors: list[float], coverage: float) -> float | None:
    """The error that a further one stays within with probability ``coverage``; ``errors`` are ascending."""
    rank = math.ceil(round((len(errors) + 1) * coverage, 9))
    return errors[rank - 1] if rank <= len(errors) else None


def forecast_intervals(tested: DataFrame, upcoming: DataFrame, coverage: float = 0.9) -> DataFrame:
    """A range around every forecast, from the errors of the asset's earlier folds.

    ``tested`` has (security_id, week, fold, y, pred), ``upcoming`` (security_id,
    week, pred).  A range is null until there are enough errors.  Rows of the
    same or a later fold never change a tested row's range.
    """
    ship_with_tasks()
    rows = tested.select("security_id", F.lit("tested").alias("kind"), "week", "fold", "y", "pred").unionByName(
        upcoming.select("security_id", F.lit("next").alias("kind"), "week", F.lit(2**31 - 1).alias("fold"),
                        F.lit(None).cast("double").alias("y"), "pred"))

    def widen(frame: pd.DataFrame) -> pd.DataFrame:
        errors: list[float] = []
        widths = {}
        for number, fold in frame.groupby("fold"):
            widths[number] = _width(errors, coverage)
            for error in (fold["y"] - fold["pred"]).abs().dropna():
                insort(errors, error)
        return frame.assign(width=frame["fold"].map(widths).astype(float)).drop(columns="fold")

    ranged = rows.groupBy("security_id").applyInPandas(
        widen, "security_id long, kind string, week date, y double, pred double, width double")
    return ranged.select("security_id", "kind", "week", "y", "pred", (F.col("pred") - F.col("width")).alias("low"),
                         (F.col("pred") + F.col("width")).alias("high"))


def interval_coverage(intervals: DataFrame) -> DataFrame:
    """Per asset: tested rows with a range, and the share of them whose true value lies in it."""
    inside = F.col("y").between(F.col("low"), F.col("high")).cast("double")
    return (intervals.where("kind = 'tested' and low is not null").groupBy("security_id")
            .agg(F.count("*").alias("ranged"), F.avg(inside).alias("coverage")))


# ----------------------------------------------------------------------------- luck or skill

def redrawn_gains(y: np.ndarray, pred: np.ndarray, run: int, redraws: int, rng: np.random.Generator) -> np.ndarray:
    """Gains over the zero forecast of series put together from runs of neighbouring rows, drawn anew each time."""
    n, runs = len(y), -(-len(y) // run)
    starts = rng.integers(0, n - run + 1, (redraws, runs))
    sizes = np.full(runs, run)
    sizes[-1] = n - run * (runs - 1)
    centred = y - y.mean()  # the variance of a redraw is that of its centred values

    def mean(values: np.ndarray) -> np.ndarray:
        so_far = np.concatenate([[0.0], np.cumsum(values)])
        return (so_far[starts + sizes] - so_far[starts]).sum(axis=1) / n

    variance = mean(centred**2) - mean(centred)**2
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(variance > 0, (mean(y**2) - mean((y - pred)**2)) / variance, np.nan)


def skill_confidence(tested: DataFrame, run: int = 8, redraws: int = 10_000, seed: int = 0, least: int = 32) -> DataFrame:
    """Per asset: how much better its forecasts explain the target than zero does, and the 90 % range of that gain.

    The range comes from redrawing weeks in runs, which keeps their ties to the
    weeks before.  An asset's draws depend on the seed and its id alone.
    """
    ship_with_tasks()

    def judge(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("week")
        key, y, pred = int(frame["security_id"].iloc[0]), frame["y"].to_numpy(), frame["pred"].to_numpy()
        n, gain, low, high = len(frame), None, None, None
        if y.min() != y.max():
            gain = (np.mean(y**2) - np.mean((y - pred)**2)) / np.var(y)
            if n >= least:
                rng = np.random.default_rng(list(hashlib.sha256(f"{seed}:{key}".encode()).digest()))
                low, high = np.nanpercentile(redrawn_gains(y, pred, run, redraws, rng), [5, 95])
        return pd.DataFrame({"security_id": [key], "gain": [gain], "low": [low], "high": [high], "n_oos": [n]}).astype(
            {"gain": float, "low": float, "high": float})

    return tested.select("security_id", "week", "y", "pred").groupBy("security_id").applyInPandas(
        judge, "security_id long, gain double, low double, high double, n_oos long")


# ----------------------------------------------------------------------------- inputs

def feature_group_value(features: DataFrame, groups: dict[str, Sequence[str]] = FEATURE_GROUPS,
                        inputs: TR.ModelInputs = TR.INPUTS) -> DataFrame:
    """Walk-forward metrics per asset with each group of inputs left out of the model, and with ``none`` left out."""
    unknown = {c for group in groups.values() for c in group} - set(inputs.features)
    if unknown:
        raise ValueError(f"the model has no input {', '.join(sorted(unknown))}")
    models = TR.fits(features, [TR.default_spec()], inputs=inputs, left_out={"none": (), **groups})
    return regression_metrics(TR.predict_tests(features, models, inputs=inputs, carried=["left_out"]), [*TR.KEYS, "left_out"])


def merge_clusters(distance: np.ndarray, limit: float) -> list[list[int]]:
    """Clusters of features by mean distance, closest pair first, as long as it is within ``limit``.

    Of equal distances, the pair with the earliest first feature merges, then
    the one whose other cluster begins earlier.
    """
    clusters = [[i] for i in range(len(distance))]
    while len(clusters) > 1:
        gap, a, b = min((distance[np.ix_(clusters[a], clusters[b])].mean().round(12), a, b)
                        for a in range(len(clusters)) for b in range(a + 1, len(clusters)))
        if gap > limit:
            break
        clusters[a] = sorted(clusters[a] + clusters.pop(b))
    return clusters


def feature_clusters(correlations: DataFrame, features: Sequence[str] = TR.INPUTS.features, limit: float = 0.3) -> DataFrame:
    """Per asset: model inputs that carry nearly the same information, and the one of each cluster to keep.

    The one to keep is closest to the others on average.
    """
    ship_with_tasks()
    place = {c: i for i, c in enumerate(features)}

    def cluster(frame: pd.DataFrame) -> pd.DataFrame:
        distance = np.zeros((len(place), len(place)))
        a, b = (frame[c].map(place).to_numpy() for c in ("feature_a", "feature_b"))
        distance[a, b] = distance[b, a] = 1 - frame["abs_corr"].fillna(0.0)
        rows = []
        for number, members in enumerate(merge_clusters(distance, limit), 1):
            apart = distance[np.ix_(members, members)].sum(axis=1).round(12)
            keep = members[int(np.argmin(apart))]
            rows += [(frame["security_id"].iloc[0], features[i], number, i == keep) for i in members]
        return pd.DataFrame(rows, columns=["security_id", "feature", "cluster", "keep"])

    return correlations.groupBy("security_id").applyInPandas(
        cluster, "security_id long, feature string, cluster int, keep boolean")


# ----------------------------------------------------------------------------- jobs over a data folder

def nested_penalty_choice_job(spark, root):
    return nested_penalty_choice(features_table(spark, root), StageStore(spark, fresh_run_dir(spark, "nested_penalty_choice")))


def forecast_intervals_job(spark, root):
    """Writes each asset's share of tested rows within their range and returns all ranges."""
    run = ForecastRun(spark, root, fresh_run_dir(spark, "forecast_intervals"))
    run.ensure_features()
    features = run.store.read("features")
    upcoming = TR.latest_week_forecast(run.store.read("features_all"), TR.final_model_fit(features))
    ranges = run.store.write_and_read(forecast_intervals(
        TR.walk_forward_predictions(features), upcoming.withColumnRenamed(TR.PREDICTED, "pred")), "intervals")
    run.store.write(interval_coverage(ranges), "interval_coverage")
    return ranges


def skill_confidence_job(spark, root):
    return skill_confidence(TR.walk_forward_predictions(features_table(spark, root)))


def feature_group_value_job(spark, root):
    return feature_group_value(features_table(spark, root))


def feature_clusters_job(spark, root):
    return feature_clusters(TR.feature_correlations(features_table(spark, root)))
