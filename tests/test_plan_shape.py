"""Physical plans: keyed windows stay distributed, one exchange per window block, Python only in the solve."""

import os

import pytest

from weekcast import session
from weekcast.functions.calendar import week_ending
from weekcast.operators.align import align_on_keys
from weekcast.operators.models import model_spec
from weekcast.operators.windows import by_series
from weekcast.plans import confidence
from weekcast.plans import features as FT
from weekcast.plans import panel as P
from weekcast.plans import training as TR
from weekcast.plans import weekly as W
from weekcast.sources.tables import Tables
from weekcast.streaming.incremental import CURRENT, WeeklyTables, _ohlcv


def panel_features(panel):
    return FT.build_features(panel)


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def panel(spark, root, tmp_path_factory):
    path = os.path.join(str(tmp_path_factory.mktemp("panel")), "panel")
    P.build_panel(P.panel_inputs(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def test_feature_block_is_one_exchange_and_one_sort(panel):
    plan = physical(FT.features_before_drop(panel))
    assert "SinglePartition" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1
    assert "Python" not in plan


def test_scan_prunes_columns_and_pushes_the_start_date(spark, root):
    plan = physical(W.weekly_close_prices(Tables(spark, root).bars()))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<symbol:string,ts:timestamp_ntz,adj_close:double,received_at:timestamp_ntz>" in scan
    assert "GreaterThanOrEqual(ts,2018-01-01T00:00)" in scan


def test_fits_take_one_exchange_and_one_python_pass(panel):
    plan = physical(TR.fits(panel_features(panel), [model_spec("ridge", 20.0)], final=True))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_only_the_fits_run_python(panel):
    plan = physical(TR.walk_forward_metrics(panel_features(panel), model_spec("ridge", 20.0)))
    assert plan.count("FlatMapGroupsInPandas") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_bars_are_shuffled_once_to_their_weekly_parts(spark, root):
    current = W.current_bars(Tables(spark, root).bars())
    assert physical(W.subweek_bars(current)).count("Exchange hashpartitioning") == 1


def test_large_files_are_shuffled_into_more_partitions(spark, root, monkeypatch):
    bars = Tables(spark, root).bars()
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert session.partitions_for(bars) == configured
    size = sum(os.path.getsize(file.removeprefix("file://")) for file in bars.inputFiles())
    monkeypatch.setattr(session, "FILE_BYTES_PER_TASK", size // (3 * configured))
    assert session.partitions_for(bars) >= 3 * configured
    assert f", {session.partitions_for(bars)})" in physical(W.current_bars(bars))


def test_aligned_series_need_no_further_shuffle_for_their_windows(spark):
    price, interest = (spark.range(9).selectExpr("id % 3 as security_id", "date_add(date'2024-01-01', 7 * int(id)) as week",
                                                 f"id as {name}") for name in ("price", "gt_interest"))
    aligned = align_on_keys([price, interest], ["security_id", "week"])
    assert physical(by_series(aligned, ["security_id"])).count("Exchange hashpartitioning") == 1


def test_feature_groups_are_fitted_in_one_pass(panel):
    plan = physical(confidence.feature_group_value(panel_features(panel)))
    assert plan.count("FlatMapGroupsInPandas") == 1


def test_null_report_does_not_shuffle_the_feature_values(spark, panel, tmp_path):
    FT.features_before_drop(panel).write.parquet(str(tmp_path / "rows"))
    plan = physical(FT.null_rows_report(spark.read.parquet(str(tmp_path / "rows"))))
    shuffled = plan[plan.index("Exchange hashpartitioning"):].split("\n")[1]
    assert "nan_columns" in shuffled and plan.count("Exchange hashpartitioning") == 1


def test_merge_shuffles_the_bars_of_touched_weeks_once(spark, root, tmp_path):
    tables = WeeklyTables(spark, str(tmp_path / "tables"))
    tables.merge(Tables(spark, root).bars())
    merges = tables.version().merges
    added = tables._read("current", CURRENT, merges).withColumn("week", week_ending("ts", "FRI"))
    with_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = physical(_ohlcv(tables._touched(merges, added, ["2024-01"], "FRI")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", with_threshold)
    # the bars once, and the touched weeks' keys
    assert plan.count("Exchange hashpartitioning") == 2


def test_landed_bars_are_stored_without_a_shuffle(spark, root, tmp_path):
    stored = []

    class Watched(WeeklyTables):
        def _write(self, rows, table, *args):
            if table == "current":
                stored.append(physical(rows))
            super()._write(rows, table, *args)

    bars = Tables(spark, root).bars()
    tables = Watched(spark, str(tmp_path / "tables"))
    for landed in (bars.where("received_at < '2022-01-01'"), bars.where("received_at >= '2022-01-01'")):
        tables.merge(landed)
    assert len(stored) == 2 and not any("Exchange" in plan for plan in stored)


def test_merge_leaves_other_earlier_bars_out_before_the_shuffle(spark, root, tmp_path):
    weekly = []

    class Watched(WeeklyTables):
        def _write(self, rows, table, *args):
            if table != "current":
                weekly.append(physical(rows))
            super()._write(rows, table, *args)

    bars = Tables(spark, root).bars()
    tables = Watched(spark, str(tmp_path / "tables"))
    for landed in (bars.where("received_at < '2022-01-01'"), bars.where("received_at >= '2022-01-01'")):
        tables.merge(landed)
    for plan in weekly[2:]:
        assert plan.index("Exchange hashpartitioning(symbol") < plan.index("LeftSemi")
