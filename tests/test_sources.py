"""Readers, stage snapshots and written series files."""

import datetime as dt
import os

import pytest

from weekcast.sources.csv_series import file_observations, weekly_series_files, wide_closes
from weekcast.sources.stages import StageStore


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def test_files_with_blank_headers_and_exports_are_read_alike(spark, tmp_path):
    (tmp_path / "yield.csv").write_text(",ten_year\n2018-01-01,\n2018-01-08,2.47\n2018-01-15,x\n")
    # a made-up export file: title, blank line, header, data lines with a "<1" value and carriage returns
    (tmp_path / "export.csv").write_text(
        "Category: All categories\r\n\r\nMonth,Example: (Worldwide)\r\n2017-12,57\r\n2018-01,<1\r\n \r\n")
    rows = {(r.name, str(r.obs_date)[:10]): r.value for r in file_observations(spark, str(tmp_path)).collect()}
    assert rows == {("yield.csv", "2018-01-01"): None, ("yield.csv", "2018-01-08"): 2.47, ("yield.csv", "2018-01-15"): None,
                    ("export.csv", "2017-12-01"): 57.0, ("export.csv", "2018-01-01"): None}


def test_stage_store_latest_pinned_and_incomplete(spark, scratch):
    store = StageStore(spark, os.path.join(scratch, "run"))
    with pytest.raises(FileNotFoundError):
        store.latest("panel")
    v1 = store.write(spark.createDataFrame([(1,)], "x int"), "panel")
    v2 = store.write(spark.createDataFrame([(2,)], "x int"), "panel")
    # An interrupted write: a version folder without the success marker.
    os.makedirs(os.path.join(scratch, "run", "panel", "panel_99999999_999999_999999_ffffffff"))
    assert store.versions("panel") == [v1, v2]
    assert store.read("panel").collect()[0].x == 2
    assert store.read("panel", v1).collect()[0].x == 1


def test_wide_closes(spark):
    weekly = spark.createDataFrame([("A", dt.date(2024, 1, 1), 1.0), ("B", dt.date(2024, 1, 1), 2.0),
                                    ("A", dt.date(2024, 1, 8), 3.0), ("C", dt.date(2024, 1, 8), 9.0)],
                                   "symbol string, week date, close double")
    rows = wide_closes(weekly, ["A", "B"]).orderBy("week").collect()
    assert [(r.A, r.B) for r in rows] == [(1.0, 2.0), (3.0, None)]


def test_series_files_keep_names_and_ignore_line_order(spark, tmp_path):
    # file contents made up for this test
    (tmp_path / "1.csv").write_text(',"a, ""b"" "\n2024-01-03,\n2024-01-02 09:00:00,1.5\n')
    (tmp_path / "2.csv").write_text("when,É\n2024-01-16,3\n2024-01-02,2\n")
    got = {(r.name, str(r.week)): r.value for r in weekly_series_files(spark, str(tmp_path)).collect()}
    assert got == {('a, "b" ', "2024-01-08"): 1.5, ("É", "2024-01-08"): 2.0, ("É", "2024-01-15"): None,
                   ("É", "2024-01-22"): 3.0}
