"""Whole runs: every stage's table, the dashboard, resuming, exported files and what was known when."""

import os

import numpy as np
import pandas as pd
import pytest

from weekcast.operators.align import left_enrich
from weekcast.plans import run, signals
from weekcast.plans import training as TR
from weekcast.sources.tables import Tables

KEY = ["security_id", "week"]


@pytest.fixture(scope="module")
def finished(spark, sf001, tmp_path_factory):
    made = run.ForecastRun(spark, sf001, str(tmp_path_factory.mktemp("run")))
    made.run()
    return made


def ordered(df, by=KEY):
    return df.toPandas().sort_values(by).reset_index(drop=True)


def test_a_run_leaves_all_its_tables(finished):
    store = finished.store
    features, record = store.read("features").cache(), store.read("run_metrics", fmt="json").toPandas().set_index("security_id")
    metrics = TR.walk_forward_metrics(features).toPandas().set_index("security_id")
    assert len(metrics) > 0 and set(record.index) == set(metrics.index)
    for asset, row in metrics.iterrows():
        assert record.loc[asset].walk_forward["rmse_oos"] == pytest.approx(row.rmse_oos)
        assert record.loc[asset].model_params == {"type": "ridge", "alpha": "20.0", "fit_intercept": "true"}
    saved, scored = ordered(store.read("predictions")), ordered(TR.score_with_last_fold(features))
    np.testing.assert_allclose(saved[TR.PREDICTED], scored[TR.PREDICTED], rtol=1e-9)
    assert list(saved.columns) == [*KEY, TR.TARGET, TR.PREDICTED, *TR.MODEL_FEATURES]
    assert store.read("model").count() == len(metrics) and store.read("rank_coefficients").count() == 20 * len(metrics)


def test_most_correlated_pairs_of_a_run(finished):
    frame, found = finished.store.read("features").toPandas(), ordered(finished.store.read("top_correlated_pairs"), ["security_id", "rank"])
    for asset, pairs in found.groupby("security_id"):
        table = frame[frame.security_id == asset][TR.MODEL_FEATURES].corr().abs().to_numpy()
        best = np.sort(table[np.triu_indices(20, 1)])[::-1][:10]
        np.testing.assert_allclose(pairs.abs_corr, best, rtol=1e-9)
        assert [table[TR.MODEL_FEATURES.index(a), TR.MODEL_FEATURES.index(b)] for a, b in
                zip(pairs.feature_a, pairs.feature_b, strict=True)] == pytest.approx(best)


def test_the_dashboard_adds_panel_columns_to_predictions(finished):
    got = ordered(finished.store.read("dashboard"))
    panel = finished.store.read("preprocessing").toPandas()[[*KEY, "price", "gt_interest"]]
    want = finished.store.read("predictions").toPandas().merge(panel, "left", KEY).sort_values(KEY).reset_index(drop=True)
    pd.testing.assert_frame_equal(got[want.columns], want)


def test_context_keeps_the_left_sides_columns(spark):
    left = spark.createDataFrame([(1, "own"), (2, None)], "k int, a string")
    context = spark.createDataFrame([(1, "other", 5), (3, "x", 6)], "k int, a string, b int")
    for wanted in ([], ["a", "b"]):
        assert sorted(map(tuple, left_enrich(left, context, ["k"], wanted).collect())) == [(1, "own", 5), (2, None, None)]


def test_a_stopped_run_goes_on_from_its_last_stage(spark, sf001, finished):
    before = {stage: finished.store.versions(stage) for stage in ("preprocessing", "features", "model", "dashboard")}
    again = run.ForecastRun(spark, sf001, finished.store.root).run()
    assert again.count() == finished.store.read("dashboard").count()
    assert before == {stage: finished.store.versions(stage) for stage in before} and all(map(len, before.values()))


def test_exported_series_have_a_file_each(spark, sf0001):
    rows = run.export_series_files_job(spark, sf0001).collect()
    closes = run.weekly_close_prices(Tables(spark, sf0001).bars()).toPandas()
    assert {r.series for r in rows if r.kind == "price"} == set(closes.symbol)
    assert len({r.path for r in rows}) == len(rows)
    one = max((r for r in rows if r.kind == "price"), key=lambda r: r.rows)
    file = pd.read_csv(one.path.replace("file://", ""))
    want = closes[closes.symbol == one.series].sort_values("week")
    assert os.path.basename(os.path.dirname(one.path)) == f"series={one.series}" and len(file) == one.rows
    np.testing.assert_array_equal(file["value"], want["close"])


def test_a_later_vintage_changes_no_known_value(spark, sf001, finished):
    got = signals.point_in_time_evaluation_job(spark, sf001).toPandas().set_index(["basis", "security_id"])
    latest = TR.walk_forward_metrics(finished.store.read("features")).toPandas().set_index("security_id")
    np.testing.assert_allclose(got.loc["latest"].rmse_oos.sort_index(), latest.rmse_oos.sort_index(), rtol=1e-9)
    assert (got.loc["as_known"].rmse_oos > 0).all()
    tables = Tables(spark, sf001)
    early = signals.known_values(tables, "2024-07-01")["weekly_macro"].where("week <= '2024-07-01'")
    every = signals.known_values(tables)["weekly_macro"].where("week <= '2024-07-01'")
    assert early.exceptAll(every).isEmpty() and every.exceptAll(early).isEmpty()


def test_a_replayed_forecast_uses_only_what_had_arrived(spark, sf001, tmp_path):
    rows = signals.forecast_replay(spark, sf001, ["2024-07-01"], str(tmp_path)).toPandas()
    assert len(rows) > 0 and rows.pred.notna().all() and rows.y.notna().any()
    metrics = signals.StageStore(spark, str(tmp_path)).read("run_metrics", fmt="json").first()
    assert metrics.n_oos == rows.y.notna().sum()
    assert metrics.rmse_oos == pytest.approx(np.sqrt(np.mean((rows.y - rows.pred)**2)))
