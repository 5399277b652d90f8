"""Looking at the forecasts as a whole: trading signals, one model for all assets, what was known when, and peers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekcast.operators.models import fit_folds, regression_metrics
from weekcast.operators.peers import closest_peers
from weekcast.operators.pooled import fit_pooled, number_weeks, predict_pooled
from weekcast.operators.windows import by_series
from weekcast.plans import training as TR
from weekcast.plans.assets import residual_alpha, weekly_returns
from weekcast.plans.dated_panels import DATES, RUN, fold_dates, panels_on, unfold_dates
from weekcast.plans.features import build_features, series_features
from weekcast.plans.model_jobs import features_table
from weekcast.plans.panel import build_panel, panel_inputs
from weekcast.plans.weekly import known_search_interest, point_in_time_macro_weekly, weekly_close_prices
from weekcast.session import fresh_run_dir
from weekcast.sources.stages import StageStore
from weekcast.sources.tables import Tables


def signal_backtest(predictions: DataFrame) -> DataFrame:
    """Weekly result of buying what is predicted to rise and selling what is predicted to fall.

    ``ret`` is the mean gain over all assets of the week, ``hit_rate`` the share
    with a gain, ``rank_ic`` the correlation between the ranks of ``pred`` and
    of ``y`` (ties share their mean rank; null where either side is constant),
    ``cum_ret`` the compounded return so far.
    """
    def rank(name: str):
        ties = F.count("*").over(Window.partitionBy("week", name))
        return F.rank().over(Window.partitionBy("week").orderBy(name)) + (ties - 1) / 2

    gain = F.signum("pred") * F.col("y")
    rows = predictions.select("week", gain.alias("gain"), rank("pred").alias("a"), rank("y").alias("b"))
    weekly = rows.groupBy("week").agg(
        F.count("*").alias("n_assets"), F.avg("gain").alias("ret"),
        F.avg((F.col("gain") > 0).cast("double")).alias("hit_rate"),
        F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("rank_ic"))
    # one row a calendar week, so a single partition holds them
    so_far = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return weekly.withColumn("cum_ret", F.product(1 + F.col("ret")).over(so_far) - 1)


def signal_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    return signal_backtest(TR.walk_forward_predictions(features_table(spark, root)))


def pooled_walk_forward(features: DataFrame, store: StageStore, inputs: TR.ModelInputs = TR.INPUTS) -> DataFrame:
    """Out-of-sample predictions of one model for all assets.

    Folds are of weeks, so an asset with a short history is predicted as well.
    The folds' models and the pooled metrics are written to ``store``.
    """
    weeks = store.write_and_read(number_weeks(features, TR.ORDER), "weeks")
    key, columns = TR.KEYS[0], (inputs.features, inputs.target)
    models = store.write_and_read(fit_pooled(features, weeks, key, TR.ORDER, *columns, train=TR.TRAIN_WINDOW,
                                             horizon=TR.HORIZON), "model")
    found = store.write_and_read(predict_pooled(features, weeks, models, key, TR.ORDER, *columns,
                                                train=TR.TRAIN_WINDOW, horizon=TR.HORIZON), "predictions")
    store.write(regression_metrics(found, []), "run_metrics", fmt="json")
    return found


def pooled_walk_forward_job(spark: SparkSession, root: str) -> DataFrame:
    return pooled_walk_forward(features_table(spark, root), StageStore(spark, fresh_run_dir(spark, "pooled_walk_forward")))


def known_values(tables: Tables, until: str | None = None) -> dict[str, DataFrame]:
    """Macro and search values as they were known in each week, from vintages up to a date."""
    observations = tables.macro_observations()
    if until is not None:
        observations = observations.where(F.col("vintage") <= F.to_date(F.lit(until)))
    return {"weekly_macro": point_in_time_macro_weekly(observations, tables.macro_catalog()),
            "search_weekly": known_search_interest(tables.search_exports())}


def point_in_time_evaluation_job(spark: SparkSession, root: str) -> DataFrame:
    """Walk-forward metrics with the latest macro and search values, and with those known in each week."""
    store = StageStore(spark, fresh_run_dir(spark, "point_in_time_evaluation"))
    latest = panel_inputs(spark, root)

    def evaluated(basis: str, inputs: dict[str, DataFrame]) -> DataFrame:
        features = store.write_and_read(build_features(build_panel(inputs)), f"features_{basis}")
        metrics = TR.walk_forward_metrics(features)
        return metrics.select(*TR.KEYS, F.lit(basis).alias("basis"), "r2_oos", "rmse_oos", "n_oos")

    return evaluated("latest", latest).unionByName(
        evaluated("as_known", {**latest, **known_values(Tables(spark, root))}))


def forecasts_on(tables: Tables, dates: Sequence[str], store: StageStore) -> DataFrame:
    """(run_date, security_id, pred): the forecasts of past Mondays, each from what had arrived by its beginning.

    All dates are worked out side by side, and rows that are the same on
    several of them are shuffled and written once.  Writes the feature rows,
    and the final models and the forecasts under their dates.
    """
    keys = [RUN, *TR.KEYS]
    macro = {date: known_values(tables, date)["weekly_macro"] for date in dates}
    panels = panels_on(tables, dates, macro, known_search_interest(tables.search_exports()), store)
    rows = store.write_and_read(fold_dates(series_features(panels, keys), dates), "features_all")
    labelled = rows.na.drop("any").select(DATES, *TR.KEYS, TR.ORDER, *TR.MODEL_FEATURES, TR.TARGET)
    models = fit_folds(unfold_dates(by_series(labelled, TR.KEYS)), keys, TR.ORDER, TR.MODEL_FEATURES, TR.TARGET,
                       [TR.default_spec()], TR.TRAIN_WINDOW, TR.HORIZON, folds="none", final=True)
    final = store.write_and_read(TR.model_table(models, keys), "model", partition_by=[RUN])
    ready = unfold_dates(rows.where(F.array_contains(DATES, F.col(TR.ORDER)))).where(F.col(RUN) == F.col(TR.ORDER))
    scored = TR.score_rows(ready.na.drop("any", subset=TR.MODEL_FEATURES), final, keys=keys).select(
        *keys, F.col(TR.PREDICTED).alias("pred"))
    return store.write_and_read(scored, "forecasts", partition_by=[RUN])


def forecast_replay(spark: SparkSession, root: str, dates: Sequence[str], folder: str) -> DataFrame:
    """(run_date, security_id, pred, y): forecasts as they would have been made on past Mondays, and what happened.

    ``run_metrics`` has their accuracy per date.  ``y`` is null while the week
    after has not happened.
    """
    tables, store = Tables(spark, root), StageStore(spark, folder)
    runs = forecasts_on(tables, dates, store)
    happened = residual_alpha(weekly_close_prices(tables.bars()), tables.securities()).select(
        *TR.KEYS, F.col(TR.ORDER).alias("run_date"), F.col(TR.TARGET).alias("y"))
    replayed = store.write_and_read(runs.join(happened, [*TR.KEYS, "run_date"], "left").select(
        "run_date", *TR.KEYS, "pred", "y"), "replay")
    store.write(regression_metrics(replayed.where("y is not null"), ["run_date"]), "run_metrics", fmt="json")
    return replayed


#: A Monday in each of six quarters.
REPLAYED = ("2024-07-01", "2024-10-07", "2025-01-06", "2025-04-07", "2025-07-07", "2025-10-06")


def forecast_replay_job(spark: SparkSession, root: str) -> DataFrame:
    return forecast_replay(spark, root, REPLAYED, fresh_run_dir(spark, "forecast_replay"))


def peer_assets_job(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's five most correlated peers of its sector, by weekly returns."""
    tables = Tables(spark, root)
    members = (tables.securities().where(F.col("benchmark_symbol").isNotNull() & F.col("sector").isNotNull())
               .select("security_id", "symbol", "sector"))
    return closest_peers(members, weekly_returns(weekly_close_prices(tables.bars())))
