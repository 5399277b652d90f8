"""Landed data that is incomplete, late or spread over files, and tables that jobs leave behind."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from weekcast.plans import assets, features, model_jobs, weekly
from weekcast.session import output_root
from weekcast.sources.bars import OHLCV_FIELDS
from weekcast.sources.stages import StageStore
from weekcast.sources.tables import Tables


@pytest.mark.parametrize("field", OHLCV_FIELDS)
def test_a_missing_price_field_fails(spark, sf0001, tmp_path, field):
    spark.read.parquet(f"{sf0001}/bars.parquet").limit(10).drop(field).write.parquet(f"{tmp_path}/bars.parquet")
    for job in (weekly.daily_ohlcv_job, weekly.microstructure_table_job):
        with pytest.raises(ValueError, match=field):
            job(spark, str(tmp_path))


def test_a_named_snapshot_is_pinned_but_never_the_latest(spark, tmp_path):
    store = StageStore(spark, str(tmp_path))
    store.write(spark.range(3), "panel")
    store.write(spark.range(5), "panel", name="zero_hour")
    assert (store.read("panel").count(), store.read("panel", "zero_hour").count()) == (3, 5)
    with pytest.raises(ValueError):
        store.write(spark.range(1), "panel", name="panel_latest")


def test_other_specs_give_other_columns(spark, sf0001):
    specs = [{"type": "lag", "column": "price", "lag": 2}, {"type": "diff", "column": "price_lag_2", "lag": 1}]
    frame = features.features_before_drop(features._panel(spark, sf0001), specs)
    assert frame.columns[-2:] == ["price_lag_2", "price_lag_2_diff_1"] and "gt_interest_diff_1" not in frame.columns


def test_model_jobs_leave_their_tables(spark, sf0001):
    record = model_jobs.run_metrics_record_job(spark, sf0001)
    base = f"{output_root(spark)}/run_metrics_record"
    run = max((os.path.join(base, d) for d in os.listdir(base)), key=os.path.getmtime)
    store = StageStore(spark, run)
    assert store.has("model") and store.has("run_metrics")
    assert record.columns == store.read("run_metrics", fmt="json", schema=record.schema).columns


def test_relative_strength_against_a_plain_walk(spark, sf0001):
    found = assets.benchmark_relative_strength_job(spark, sf0001).toPandas().sort_values(["security_id", "week"])
    for _, rows in found.groupby("security_id"):
        filled = rows["rel_strength"].ffill().to_numpy()
        for n in (4, 12):
            expected = np.r_[np.full(min(n, len(filled)), np.nan), filled[n:] / filled[:-n] - 1] \
                if len(filled) > n else np.full(len(filled), np.nan)
            np.testing.assert_allclose(rows[f"rel_strength_mom_{n}"].to_numpy(float), expected, rtol=1e-12)
    closes = weekly.weekly_close_prices_job(spark, sf0001)
    owned = assets.assets(Tables(spark, sf0001).securities())
    assert len(found) == closes.join(owned, "symbol").where(F.col("week").isNotNull()).count()


def test_weekly_parts_carry_no_times_and_give_the_weeks_of_the_bars(spark, sf0001):
    current = weekly.current_bars(Tables(spark, sf0001).bars()).cache()
    assert "timestamp" not in " ".join(kind for _, kind in weekly.subweek_bars(current).dtypes)
    closes, ohlcv = weekly.weekly_closes_and_bars(current, materialize=False)
    for found, expected in ((closes, weekly.closes_from_current(current)), (ohlcv, weekly.ohlcv_from_current(current))):
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
