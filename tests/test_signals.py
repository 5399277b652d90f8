"""Signals, the pooled model, peers and panel revisions against plain pandas and NumPy."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from weekcast.operators import peers, pooled
from weekcast.plans import panel, signals
from weekcast.plans import training as TR
from weekcast.plans.weekly import known_search_interest
from weekcast.sources.stages import StageStore

FIRST = dt.date(2020, 1, 6)


def test_signals_of_a_week(spark):
    rows = [(FIRST, 0.1, 0.02), (FIRST, -0.2, 0.01), (FIRST, 0.3, 0.03), (dt.date(2020, 1, 13), 0.1, -0.5)]
    first, second = signals.signal_backtest(
        spark.createDataFrame(rows, "week date, pred double, y double")).orderBy("week").collect()
    assert (first.n_assets, first.ret, first.hit_rate, first.rank_ic) == (
        3, pytest.approx(0.04 / 3), pytest.approx(2 / 3), pytest.approx(1))
    assert second.rank_ic is None and second.cum_ret == pytest.approx((1 + 0.04 / 3) * 0.5 - 1)


def test_tied_ranks_share_their_mean(spark):
    rng = np.random.default_rng(4)
    frame = pd.DataFrame({"week": [FIRST] * 60, "pred": rng.integers(-3, 4, 60) / 10, "y": rng.integers(-5, 6, 60) / 10})
    got = signals.signal_backtest(spark.createDataFrame(frame)).first()
    assert got.rank_ic == pytest.approx(frame["pred"].rank().corr(frame["y"].rank()))


@pytest.mark.parametrize("tasks, batch", [(1, 10_000), (7, 5)])
def test_pooled_model_equals_a_fit_on_all_training_rows(spark, tasks, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    rng, rows = np.random.default_rng(1), []
    for asset in range(6):
        for week in range(40 * (asset == 5) // 2, 40):
            x = rng.normal(size=2) * [1, 100] + [1e6, 0]
            rows.append((asset, FIRST + dt.timedelta(7 * week), *x, 3.0, x[1] / 50 + rng.normal()))
    rows[3] = (*rows[3][:2], 1e12, *rows[3][3:])  # an extreme value in an early week only
    frame = pd.DataFrame(rows, columns=["security_id", "week", "p", "q", "same", "y"])
    table, features = spark.createDataFrame(frame).repartition(tasks), ["p", "q", "same"]
    weeks = pooled.number_weeks(table, "week")
    models = pooled.fit_pooled(table, weeks, "security_id", "week", features, "y", train=20, horizon=4)
    got = pooled.predict_pooled(table, weeks, models, "security_id", "week", features, "y", train=20, horizon=4)
    got = got.toPandas().sort_values(["week", "security_id"])
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    frame["w"] = frame["week"].rank(method="dense").astype(int) - 1
    expected = []
    for fold in range(5):
        known = frame[(frame.w >= 4 * fold) & (frame.w < 20 + 4 * fold)]
        mean, scale = known[features].mean(), known[features].std(ddof=0).replace(0, 1)
        z = ((known[features] - mean) / scale).to_numpy()
        coef = np.linalg.solve(z.T @ z + 20 * np.eye(3), z.T @ (known.y - known.y.mean()))
        tested = frame[(frame.w >= 20 + 4 * fold) & (frame.w < 24 + 4 * fold)]
        expected.append(tested.assign(fold=fold, pred=known.y.mean() + ((tested[features] - mean) / scale) @ coef))
    expected = pd.concat(expected).sort_values(["week", "security_id"])
    assert got.fold.tolist() == expected.fold.tolist() and got.y.tolist() == expected.y.tolist()
    np.testing.assert_allclose(got.pred, expected.pred, rtol=1e-8, atol=1e-10)  # some predictions are near 0


def test_pooled_job_keeps_models_and_metrics(spark, tmp_path):
    names = [*TR.MODEL_FEATURES, TR.TARGET]
    rng = np.random.default_rng(2)
    frame = pd.DataFrame(rng.normal(size=(480, len(names))), columns=names)
    frame["security_id"], frame["week"] = np.repeat([1, 2], 240), [FIRST + dt.timedelta(7 * i) for i in range(240)] * 2
    store = StageStore(spark, str(tmp_path))
    found = signals.pooled_walk_forward(spark.createDataFrame(frame), store)
    assert found.count() == 24 and store.read("model").count() == 3
    assert store.read("run_metrics", fmt="json").first().n_oos == 24


@pytest.mark.parametrize("block", [512, 3])
def test_peers_equal_all_pairs(spark, block):
    rng = np.random.default_rng(3)
    common = rng.normal(size=80)
    table = pd.DataFrame({f"S{i}": common * rng.random() + rng.normal(size=80) for i in range(10)},
                         index=[FIRST + dt.timedelta(7 * i) for i in range(80)])
    table["S7"] = 0.1  # never moves
    table.loc[table.index[:40], "S8"] = np.nan  # too few common weeks
    table.loc[table.index[5:9], "S2"] = np.nan
    members = [(i, f"S{i}", "a" if i < 9 else "b") for i in range(10)] + [(20, "S1", "a")]
    series = table.rename_axis("week").reset_index().melt("week", var_name="symbol", value_name="ret")
    got = peers.closest_peers(spark.createDataFrame(members, "security_id long, symbol string, sector string"),
                              spark.createDataFrame(series), k=3, block=block).toPandas()
    expected = []
    for one, symbol, sector in members:
        found = []
        for other, its, same in members:
            both = pd.DataFrame({"x": table[symbol], "y": table[its]}).dropna()
            if other != one and same == sector and len(both) >= 52 and both.x.nunique() > 1 and both.y.nunique() > 1:
                found.append((-round(np.corrcoef(both.x, both.y)[0, 1], 12), other, len(both)))
        expected += [(one, i + 1, other, -corr, n) for i, (corr, other, n) in enumerate(sorted(found)[:3])]
    got = got.sort_values(["security_id", "rank"])
    expected = pd.DataFrame(sorted(expected), columns=got.columns)
    assert got.drop(columns="corr").to_numpy().tolist() == expected.drop(columns="corr").to_numpy().tolist()
    np.testing.assert_allclose(got["corr"], expected["corr"], atol=1e-11)


def test_search_interest_waits_for_the_month_to_end(spark):
    lines = [(1, 1, n, line) for n, line in enumerate(["title", "", "Month,x: (US)", "2024-01,5", "2024-02,", "2024-03,7"], 1)]
    found = known_search_interest(spark.createDataFrame(
        lines, "export_id long, security_id long, line_no int, line string")).orderBy("week").collect()
    assert (found[0].week, found[-1].week) == (dt.date(2024, 1, 1), dt.date(2024, 3, 4))
    for row in found:
        assert row.gt_interest == (5 if row.week.month == 2 else None)


def test_panel_revisions(spark):
    schema = "security_id long, week date, symbol string, price double, gt_interest long"
    before = spark.createDataFrame([(1, FIRST, "A", 1.0, 5), (2, FIRST, "B", 1.0, 5), (3, FIRST, "C", 1.0, 5)], schema)
    after = spark.createDataFrame([(1, FIRST, "A", 1.0 + 1e-12, 5), (2, FIRST, "B", 1.1, 6), (4, FIRST, "D", 1.0, 5)],
                                  schema)
    found = {r.security_id: (r.status, r.changed_columns) for r in panel.compare_panels(before, after).collect()}
    assert found == {2: ("changed", ["price", "gt_interest"]), 3: ("removed", []), 4: ("added", [])}
    assert panel.compare_panels(before, before).count() == 0


def test_later_data_changes_the_panel(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = panel.panel_revision_report_job(spark, folder).toPandas()
    assert len(found) and set(found.status) <= {"added", "removed", "changed"}
    assert ((found.status == "changed") == (found.changed_columns.map(len) > 0)).all()
