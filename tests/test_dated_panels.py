"""What had been received by several dates, worked out together, against each date on its own."""

import datetime as dt
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.plans import dated_panels, signals
from weekcast.plans.weekly import current_bars
from weekcast.sources.bars import BAR_SCHEMA
from weekcast.sources.stages import StageStore

DATES = ["2024-07-01", "2024-10-07"]


def test_bars_are_those_received_by_each_date(spark):
    def bar(symbol, day, received, price):
        return (symbol, dt.datetime(2024, 6, day), "1d", price, price, price, price, price, 10, "v", received)

    june, late, after = dt.datetime(2024, 6, 20), dt.datetime(2024, 10, 7), dt.datetime(2024, 11, 1)
    bars = spark.createDataFrame([  # made up: repeated, corrected, late and future deliveries
        bar("A", 3, june, 1.0), bar("A", 3, june, 1.0), bar("A", 3, late, 2.0), bar("A", 3, after, 3.0),
        bar("A", 4, june, float("nan")), bar("B", 3, late, 5.0), bar("B", 4, after, 6.0), bar("B", 5, None, 7.0),
    ], BAR_SCHEMA)
    got = dated_panels.current_bars_on(bars, DATES)
    each = [current_bars(bars.where(F.col("received_at") <= F.lit(f"{date} 00:00:00").cast("timestamp_ntz")))
            .withColumn("run_date", F.to_date(F.lit(date))) for date in DATES]
    want = reduce(DataFrame.unionByName, each).select(*got.columns)
    assert got.count() == 5 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_rows_are_folded_with_their_repeats(spark):
    days = [dt.date.fromisoformat(date) for date in DATES]
    rows = spark.createDataFrame([(1, days[0]), (1, days[1]), (2, days[1]), (2, days[1]), (None, days[0])],
                                 "value int, run_date date")
    folded = dated_panels.fold_dates(rows, DATES)
    back = dated_panels.unfold_dates(folded)
    assert folded.count() == 3 and back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()


def test_replayed_dates_share_rows_but_not_results(spark, sf001, tmp_path):
    both = signals.forecast_replay(spark, sf001, DATES, f"{tmp_path}/both").toPandas()
    alone = signals.forecast_replay(spark, sf001, DATES[:1], f"{tmp_path}/alone").toPandas()
    first = both[both.run_date == alone.run_date[0]].sort_values("security_id")
    assert 0 < len(alone) == len(first) < len(both)
    np.testing.assert_allclose(first[["pred", "y"]], alone.sort_values("security_id")[["pred", "y"]], rtol=1e-9)
    written = [StageStore(spark, f"{tmp_path}/{name}").read("features_all").count() for name in ("both", "alone")]
    assert written[0] < 1.5 * written[1]  # not a whole table for each date
