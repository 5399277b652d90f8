"""Model jobs on real feature rows against a brute-force NumPy walk-forward."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from weekcast.operators.estimators import StandardizedRidge
from weekcast.operators.models import model_spec
from weekcast.plans import model_jobs as MJ
from weekcast.plans import panel as P
from weekcast.plans import run
from weekcast.plans import training as TR
from weekcast.plans import weekly
from weekcast.plans.weekly import treated_macro_series
from weekcast.sources.tables import Tables

T, H = TR.TRAIN_WINDOW, TR.HORIZON


@pytest.fixture(scope="module")
def feats(spark):
    return MJ.features_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def frame(feats):
    return feats.toPandas().sort_values(["security_id", "week"]).reset_index(drop=True)


def fit(X, y, kind, alpha):
    mean, std = X.mean(0), X.std(0)
    scale = np.where(std > 0, std, 1.0)
    Z = (X - mean) / scale
    yc = y - y.mean()
    if kind == "linear":
        b = np.linalg.lstsq(Z, yc, rcond=None)[0]
    elif kind == "ridge":
        b = np.linalg.solve(Z.T @ Z + alpha * np.eye(Z.shape[1]), Z.T @ yc)
    else:
        m, b = len(y), np.zeros(Z.shape[1])
        for _ in range(5000):
            old = b.copy()
            for j in range(len(b)):
                rho = Z[:, j] @ (yc - Z @ b + Z[:, j] * b[j]) / m
                b[j] = np.sign(rho) * max(abs(rho) - alpha, 0) / (Z[:, j] @ Z[:, j] / m)
            if np.max(np.abs(b - old)) < 1e-15:
                break
    return mean, scale, b, y.mean()


def brute_walk_forward(frame, kind="ridge", alpha=20.0, expanding=False):
    out = []
    for sid, g in frame.groupby("security_id"):
        X, y = g[TR.MODEL_FEATURES].to_numpy(float), g[TR.TARGET].to_numpy(float)
        n = len(g)
        K = (n - T) // H if n >= T + H else 0
        for k in range(K):
            lo = 0 if expanding else k * H
            mean, scale, b, b0 = fit(X[lo:T + k * H], y[lo:T + k * H], kind, alpha)
            test = slice(T + k * H, T + k * H + H)
            pred = b0 + ((X[test] - mean) / scale) @ b
            for w, yy, pp in zip(g["week"].to_numpy()[test], y[test], pred):
                out.append((sid, pd.Timestamp(w).date(), k, yy, pp))
    return pd.DataFrame(out, columns=["security_id", "week", "fold", "y", "pred"])


def metrics(df):
    rows = []
    for sid, g in df.groupby("security_id"):
        mse = np.mean((g.y - g.pred) ** 2)
        var = np.var(g.y)
        rows.append((sid, 1 - mse / var if var else None, np.sqrt(mse), len(g)))
    return pd.DataFrame(rows, columns=["security_id", "r2_oos", "rmse_oos", "n_oos"]).set_index("security_id")


def as_frame(df, keys):
    return df.toPandas().sort_values(keys).set_index(keys)


@pytest.mark.parametrize("kind,alpha,expanding", [("ridge", 20.0, False), ("linear", None, False),
                                                  ("lasso", 1.0, False), ("ridge", 20.0, True)])
def test_walk_forward_matches_brute_force(feats, frame, kind, alpha, expanding):
    expected = brute_walk_forward(frame, kind, alpha, expanding).set_index(["security_id", "week"]).sort_index()
    got = as_frame(TR.walk_forward_predictions(feats, model_spec(kind, alpha), expanding=expanding),
                   ["security_id", "week"])
    assert len(expected) > 0 and list(got.index) == list(expected.index)
    np.testing.assert_array_equal(got.fold.to_numpy(), expected.fold.to_numpy())
    np.testing.assert_allclose(got.pred.to_numpy(), expected.pred.to_numpy(), rtol=1e-6, atol=1e-9)
    m = as_frame(TR.walk_forward_metrics(feats, model_spec(kind, alpha), expanding=expanding), ["security_id"])
    e = metrics(expected.reset_index())
    np.testing.assert_allclose(m.rmse_oos.to_numpy(), e.rmse_oos.to_numpy(), rtol=1e-6)
    np.testing.assert_allclose(m.r2_oos.to_numpy(), e.r2_oos.to_numpy(), rtol=1e-6, atol=1e-9)
    assert list(m.n_oos) == list(e.n_oos)


def test_comparison_and_sweep_share_rows(feats):
    cmp = TR.model_comparison(feats).toPandas()
    assert set(cmp.model) == {"linear", "ridge", "lasso", "zero"}
    assert (cmp.groupby("security_id").n_oos.nunique() == 1).all()
    assert (cmp[cmp.model == "zero"].r2_oos <= 0).all()
    sweep = TR.ridge_alpha_sweep(feats).toPandas()
    for _, g in sweep.groupby("security_id"):
        assert g.best.sum() == 1
        best = g.sort_values(["rmse_oos", "alpha"]).iloc[0]
        assert bool(best.best)


def test_last_fold_scores_final_fit_and_forecast(feats, frame, spark):
    scored = as_frame(TR.score_with_last_fold(feats), ["security_id", "week"])
    final = as_frame(TR.final_model_fit(feats), ["security_id"])
    for sid, g in frame.groupby("security_id"):
        X, y = g[TR.MODEL_FEATURES].to_numpy(float), g[TR.TARGET].to_numpy(float)
        n = len(g)
        if n < T + H:
            assert sid not in final.index
            continue
        K = (n - T) // H
        mean, scale, b, b0 = fit(X[(K - 1) * H:T + (K - 1) * H], y[(K - 1) * H:T + (K - 1) * H], "ridge", 20.0)
        np.testing.assert_allclose(scored.loc[sid].pred_alpha_fwd_1.to_numpy(), b0 + ((X - mean) / scale) @ b,
                                   rtol=1e-6, atol=1e-9)
        mean, scale, b, b0 = fit(X, y, "ridge", 20.0)
        np.testing.assert_allclose(final.loc[sid].coef, b, rtol=1e-6, atol=1e-10)
        np.testing.assert_allclose(final.loc[sid].scale, scale, rtol=1e-9)
        assert final.loc[sid].intercept == pytest.approx(b0)
    ranks = TR.rank_coefficients(TR.final_model_fit(feats)).toPandas()
    for sid, g in ranks.groupby("security_id"):
        ordered = g.sort_values("rank")
        assert list(ordered["rank"]) == list(range(1, 21))
        assert list(np.abs(ordered.coefficient)) == sorted(np.abs(ordered.coefficient), reverse=True)


def test_custom_estimator_equals_aggregated_ridge(feats):
    custom = as_frame(TR.custom_estimator_walk_forward(feats, lambda: StandardizedRidge(20.0)),
                      ["security_id", "week"])
    native = as_frame(TR.walk_forward_predictions(feats), ["security_id", "week"])
    assert list(custom.index) == list(native.index)
    np.testing.assert_allclose(custom.pred.to_numpy(), native.pred.to_numpy(), rtol=1e-6, atol=1e-9)


def test_run_record(feats):
    rec = TR.run_metrics_record(feats).toPandas().set_index("security_id")
    cut = as_frame(TR.oos_cutoff_date(feats), ["security_id"])
    assert set(rec.index) == set(cut.index)
    row = rec.iloc[0]
    assert row.model_type == "ridge" and row.train_window == T and row.horizon == H
    assert list(row.features_used) == TR.MODEL_FEATURES
    assert row.target_col == "alpha_fwd_1" and row.predicted_col == "pred_alpha_fwd_1"
    assert row.walk_forward["n_oos"] == row.zero_baseline["n_oos"]
    assert dict(row.model_params) == {"type": "ridge", "alpha": "20.0", "fit_intercept": "true"}


def test_latest_week_forecast_uses_newest_complete_inputs(spark, feats):
    from weekcast.plans import features as FT
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    before = FT.features_before_drop(P.build_panel(P.panel_inputs(spark, root)))
    got = as_frame(TR.latest_week_forecast(before, TR.final_model_fit(feats)), ["security_id"])
    rows = before.toPandas()
    final = as_frame(TR.final_model_fit(feats), ["security_id"])
    assert set(got.index) == set(final.index)
    for sid, model in final.iterrows():
        ready = rows[(rows.security_id == sid)].dropna(subset=TR.MODEL_FEATURES).sort_values("week")
        newest = ready.iloc[-1]
        x = newest[TR.MODEL_FEATURES].to_numpy(float)
        expected = model.intercept + np.sum(np.array(model.coef) * (x - np.array(model["mean"])) / np.array(model.scale))
        assert got.loc[sid].week == newest.week
        assert got.loc[sid].pred_alpha_fwd_1 == pytest.approx(expected, rel=1e-9, abs=1e-12)
        assert bool(got.loc[sid].labelled) == (not pd.isna(newest[TR.TARGET]))


def test_run_with_other_treatments_features_and_target(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = run.custom_config_run_job(spark, root).toPandas().sort_values(["security_id", "week"])
    inputs, tested = run.EXCESS_RETURN.inputs, 0
    for _, g in got.groupby("security_id"):
        X, y = g[list(inputs.features)].to_numpy(float), g[inputs.target].to_numpy(float)
        expected = np.full(len(g), np.nan)
        for k in range(max(0, (len(g) - T) // H)):
            mean, scale, b, b0 = fit(X[k * H:T + k * H], y[k * H:T + k * H], "ridge", 20.0)
            test = slice(T + k * H, T + k * H + H)
            expected[test] = b0 + ((X[test] - mean) / scale) @ b
        np.testing.assert_allclose(g[inputs.predicted].to_numpy(float), expected, rtol=1e-6, atol=1e-9)
        tested += np.isfinite(expected).sum()
    assert tested > 0


@pytest.mark.parametrize("settings, error", [
    ({"treatments": {"vol_index": "median"}}, "unknown treatment"), ({"treatments": {"weather": "last"}}, "unknown source"),
    ({"specs": [{"type": "cube", "column": "price"}]}, "unknown feature type"), ({"model_type": "forest"}, "unknown model"),
    ({"inputs": TR.ModelInputs(features=("price_mom_9",))}, "price_mom_9"),
    ({"inputs": TR.ModelInputs(target="excess")}, "needs an expression")])
def test_wrong_settings_fail_before_any_work(settings, error):
    with pytest.raises(ValueError, match=error):
        run.RunSettings(**settings)


def test_every_source_takes_a_treatment(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    chosen = {"price": "mean", "bench": "mean", "gt_interest": "last", "cpi": "mean"}
    panel = P.build_panel(P.panel_inputs(spark, root, chosen)).toPandas()
    means = weekly.weekly_mean_close(Tables(spark, root).bars(), weekly.DEFAULT_START).toPandas().set_index(["symbol", "week"])
    assert len(panel) > 0
    for column, symbol in (("price", panel.symbol), ("bench", ["MKTX"] * len(panel))):
        want = means.loc[list(zip(symbol, panel.week, strict=True)), "close"].to_numpy()
        np.testing.assert_allclose(panel[column].to_numpy(), want, rtol=1e-12)
    # monthly values are not spread, so only the weeks that a month begins in are complete
    assert panel.week.map(lambda week: week.day <= 7).all()


def test_treatments_by_name_function_or_error(spark):
    obs = spark.createDataFrame([("S", dt.date(2024, 1, d), v, dt.date(2024, 2, 1)) for d, v in ((9, 1.0), (11, 4.0))],
                                "series_code string, obs_date date, value double, vintage date")
    catalog = spark.createDataFrame([("S", "s", "D")], "series_code string, panel_name string, frequency string")
    value = lambda how: treated_macro_series(obs, catalog, {"s": how}).collect()[0].value
    assert (value("last"), value("mean")) == (4.0, 2.5)
    assert value(lambda rows: rows.groupBy("name", F.lit(dt.date(2024, 1, 15)).alias("week"))
                 .agg(F.max("value").alias("value"))) == 4.0
    with pytest.raises(ValueError, match="unknown treatment"):
        value("median")


def test_fold_diagnostics(feats, frame):
    got = as_frame(TR.fold_diagnostics(feats), ["security_id", "fold"])
    overall = as_frame(TR.walk_forward_metrics(feats), ["security_id"])
    for sid, g in got.groupby("security_id"):
        assert np.mean(g.rmse_oos**2) == pytest.approx(overall.loc[sid].rmse_oos**2)
        rows = frame[frame.security_id == sid].iloc[:T]
        X, y = rows[TR.MODEL_FEATURES].to_numpy(float), rows[TR.TARGET].to_numpy(float)
        mean, scale, b, b0 = fit(X, y, "ridge", 20.0)
        first = g.iloc[0]
        assert first.r2_train == pytest.approx(1 - np.sum((y - b0 - ((X - mean) / scale) @ b)**2) / np.sum((y - b0)**2))
        assert (first.coef_l1, first.coef_l2) == (pytest.approx(np.abs(b).sum()), pytest.approx(np.sqrt(b @ b)))
