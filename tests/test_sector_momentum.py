"""Leave-one-out sector momentum against a brute-force pandas version."""

import datetime as dt

import numpy as np

from weekcast.plans.assets import sector_momentum


def test_matches_brute_force_with_gaps_and_odd_rows(spark):
    rng = np.random.default_rng(5)
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(days=7 * i) for i in range(10)]
    closes = []
    for sym in ["A", "B", "C", "D", "E"]:
        for i, w in enumerate(weeks):
            value = float(100 + rng.normal() * 5)
            if (sym, i) in {("B", 3), ("C", 0), ("C", 5)}:
                value = None  # gaps: momentum forward-fills across them
            closes.append((sym, w, value))
    weekly = spark.createDataFrame(closes, "symbol string, week date, close double")
    # Made-up security master: two sectors, one security without a sector.
    secs = spark.createDataFrame(
        [(1, "A", "tech", "M"), (2, "B", "tech", "M"), (3, "C", "tech", "M"), (4, "D", "energy", "M"),
         (5, "E", None, "M")],
        "security_id long, symbol string, sector string, benchmark_symbol string")
    got = {(r.security_id, r.week): (r.peers, r.sector_mom_n) for r in sector_momentum(weekly, secs).collect()}

    frame = weekly.toPandas().sort_values(["symbol", "week"])
    frame["f"] = frame.groupby("symbol").close.ffill()
    frame["mom"] = frame.f / frame.groupby("symbol").f.shift(4).replace(0, np.nan) - 1
    sector = {"A": "tech", "B": "tech", "C": "tech", "D": "energy"}
    ids = {"A": 1, "B": 2, "C": 3, "D": 4}
    expected = {}
    for sym, sec in sector.items():
        for w in weeks:
            others = frame[(frame.symbol.map(sector.get) == sec) & (frame.symbol != sym) & (frame.week == w)].mom.dropna()
            expected[(ids[sym], w)] = (len(others), others.mean() if len(others) else None)
    assert set(got) == set(expected)
    for key, (peers, value) in expected.items():
        assert got[key][0] == peers
        if value is None:
            assert got[key][1] is None
        else:
            assert abs(got[key][1] - value) < 1e-12
