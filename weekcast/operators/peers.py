"""The most correlated members of each group of series.

Members are dealt into blocks, and each pair of blocks of one group is compared
by matrix products in one task.  Only a member's best partners leave the task,
so neither a task's memory nor the shuffled rows grow with the group's pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.session import ship_with_tasks

#: Members in a block.
BLOCK = 512
#: Decimals to which correlations count as tied.
TIED = 12


def common_correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation of each column of ``a`` with each of ``b`` over the rows where both are present, and their number.

    NaN marks an absent value, and a correlation where either side is constant.
    """
    has_a, has_b = ~np.isnan(a), ~np.isnan(b)
    x, y = (np.where(has, m - np.nanmedian(m, axis=0), 0.0) for m, has in ((a, has_a), (b, has_b)))
    in_a, in_b = has_a.astype(float), has_b.astype(float)
    n = in_a.T @ in_b
    some = np.maximum(n, 1)
    sum_x, sum_y, square_x, square_y = x.T @ in_b, in_a.T @ y, (x * x).T @ in_b, in_a.T @ (y * y)
    var_x, var_y = square_x - sum_x**2 / some, square_y - sum_y**2 / some
    doubtful = (var_x <= 1e-6 * square_x) | (var_y <= 1e-6 * square_y)
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = (x.T @ y - sum_x * sum_y / some) / np.sqrt(var_x * var_y)
    for i, j in zip(*np.nonzero(doubtful), strict=True):  # sums cannot tell a constant from a nearly constant side
        both = has_a[:, i] & has_b[:, j]
        p, q = a[both, i], b[both, j]
        varies = len(p) > 1 and np.ptp(p) > 0 and np.ptp(q) > 0
        corr[i, j] = np.corrcoef(p, q)[0, 1] if varies else np.nan
    return np.clip(corr, -1, 1), n.astype(np.int64)


def _best(ids: np.ndarray, others: np.ndarray, corr: np.ndarray, n: np.ndarray, k: int, least: int) -> list[tuple]:
    """The ``k`` best partners of each row of ``corr``, ties to the smaller id."""
    found = []
    for i, own in enumerate(ids.tolist()):
        fit = np.flatnonzero((n[i] >= least) & ~np.isnan(corr[i]) & (others != own))
        order = np.lexsort([others[fit], -np.round(corr[i, fit], TIED)])[:k]
        found += [(own, int(others[j]), float(corr[i, j]), int(n[i, j])) for j in fit[order]]
    return found


def closest_peers(members: DataFrame, series: DataFrame, *, k: int = 5, least_common: int = 52,
                  block: int = BLOCK) -> DataFrame:
    """Each member's ``k`` most correlated others of its group.

    ``members`` has ``security_id`` (unique), ``symbol`` and ``sector``, ``series``
    has ``symbol``, ``week`` and ``ret``.  Pairs with fewer than ``least_common``
    common weeks, or with a side that is constant over them, are left out.
    """
    ship_with_tasks()
    lines = (series.where(F.col("ret").isNotNull() & ~F.isnan("ret")).groupBy("symbol")
             .agg(F.collect_list(F.struct(F.unix_date("week").alias("day"), "ret")).alias("line")))
    counts = members.groupBy("sector").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = (members.join(counts, "sector").join(lines, "symbol")
             .withColumn("part", F.pmod(F.xxhash64("security_id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    met = dealt.select("sector", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                       "part", "security_id", F.col("line.day").alias("days"), F.col("line.ret").alias("rets"))

    def compare(group: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("security_id")
        days = np.concatenate(frame["days"].to_list())
        start = days.min()
        table = np.full(((days.max() - start) // 7 + 1, len(frame)), np.nan)
        column = np.repeat(np.arange(len(frame)), frame["days"].map(len))
        table[(days - start) // 7, column] = np.concatenate(frame["rets"].to_list())
        ids, left = frame["security_id"].to_numpy(), (frame["part"] == group[1]).to_numpy()
        right = (frame["part"] == group[2]).to_numpy()
        corr, n = common_correlations(table[:, left], table[:, right])
        if group[1] == group[2]:  # a pair has one value in both directions
            corr = np.where(np.tri(len(corr), dtype=bool), corr, corr.T)
        found = _best(ids[left], ids[right], corr, n, k, least_common)
        if group[1] != group[2]:
            found += _best(ids[right], ids[left], corr.T, n.T, k, least_common)
        return pd.DataFrame(found, columns=["security_id", "peer_id", "corr", "common_weeks"])

    found = met.groupBy("sector", "first", "second").applyInPandas(
        compare, "security_id long, peer_id long, corr double, common_weeks long")
    best = Window.partitionBy("security_id").orderBy(F.round("corr", TIED).desc(), "peer_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "security_id", "rank", "peer_id", "corr", "common_weeks")
