"""A panel from a mixed folder of series files and search exports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from weekcast.plans import file_panel
from weekcast.sources.stages import StageStore

LISTED = "security_id long, column string, file string, treatment string"
MONDAY = dt.date(2024, 1, 8)


@pytest.fixture
def folder(tmp_path):
    # made-up files: a series in any order, one in parts, and an export with a repeated month
    (tmp_path / "files" / "parts").mkdir(parents=True)
    (tmp_path / "files" / "price.csv").write_text("time,AAA\n2024-01-05,3.0\n2024-01-02,1.0\n2024-01-04,NaN\n2024-01-09,7\n")
    (tmp_path / "files" / "parts" / "a.csv").write_text("date,rate\n2024-01-03,5.0\n")
    (tmp_path / "files" / "parts" / "b.csv").write_text("2024-01-20,6.0\n")
    (tmp_path / "files" / "export.csv").write_text(
        "Category: All\n\nMonth,aaa: (World)\n2024-01,40\r\n2024-02,<1\r\n2024-01,50\r\n2024-03,9\r\n")
    return str(tmp_path / "files")


def build(spark, folder, tmp_path, listed, **more):
    columns = sorted({row[1] for row in listed})
    table = spark.createDataFrame(listed, LISTED)
    panel = file_panel.panel_from_files(StageStore(spark, str(tmp_path / "run")), folder, table, columns, **more)
    return {(r.security_id, r.week): tuple(r)[2:] for r in panel.collect()}


def test_each_file_has_its_own_treatment(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(file_panel, "ASSETS_PER_COPY", 3)
    listed = [(i, c, f, how) for i in range(20) for c, f, how in (
        ("a", "price.csv", "last" if i % 2 else "mean"), ("b", "parts", "forward_fill"), ("c", "export.csv", "spread"))]
    rows = build(spark, folder, tmp_path, listed)
    assert rows == {(i, week): (price, 5.0, 50.0) for i in range(20)
                    for week, price in ((MONDAY, 3.0 if i % 2 else 2.0), (dt.date(2024, 1, 15), 7.0))}


def test_a_treatment_can_be_the_callers_function(spark, folder, tmp_path):
    def highest(obs):
        return obs.groupBy("name", F.lit(MONDAY).alias("week")).agg(F.max("value").alias("value"))

    rows = build(spark, folder, tmp_path, [(1, "a", "price.csv", "highest")], treatments={"highest": highest})
    assert rows == {(1, MONDAY): (7.0,)}


@pytest.mark.parametrize("row, error", [((1, "a", "price.csv", "median"), ValueError), ((1, "a", "gone.csv", "last"), FileNotFoundError)])
def test_wrong_lists_fail_before_any_work(spark, folder, tmp_path, row, error):
    with pytest.raises(error):
        build(spark, folder, tmp_path, [row])
    assert not (tmp_path / "run").exists()
