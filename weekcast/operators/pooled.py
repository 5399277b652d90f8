"""One ridge model per fold of weeks, trained on the rows of all series together.

Folds begin and end at multiples of a few weeks.  Each task reduces the rows of
every such block of weeks, batch by batch, to their count, mean and centred
cross products, so what is shuffled depends on the calendar and the number of
tasks alone.  A fold merges its blocks' moments around its own mean, so extreme
values in other weeks do not cost it precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekcast.operators.models import prediction
from weekcast.session import ship_with_tasks

MOMENTS = "n double, mean array<double>, cross array<double>, low array<double>, high array<double>"
MOMENT_COLUMNS = ["n", "mean", "cross", "low", "high"]


def moments_of(table: np.ndarray) -> tuple:
    """Count, mean, centred cross products, smallest and largest values of each column."""
    mean = table.mean(axis=0)
    centred = table - mean
    return float(len(table)), mean, (centred.T @ centred).ravel(), table.min(axis=0), table.max(axis=0)


def merged(frame: pd.DataFrame) -> tuple:
    """The moments of all rows from the moments of their parts."""
    n, mean = frame["n"].to_numpy(), np.stack(frame["mean"])
    centre = n @ mean / n.sum()
    gap = mean - centre
    cross = np.stack(frame["cross"]).sum(axis=0) + ((gap * n[:, None]).T @ gap).ravel()
    return n.sum(), centre, cross, np.stack(frame["low"]).min(axis=0), np.stack(frame["high"]).max(axis=0)


def ridge_from_moments(moments: tuple, alpha: float) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Intercept, standardised coefficients, means and scales; the target is the last column."""
    n, mean, cross, low, high = moments
    cross = cross.reshape(len(mean), -1)
    varies = (low != high)[:-1]
    scale = np.where(varies, np.sqrt(np.diag(cross)[:-1] / n), 1.0)
    scale[scale == 0] = 1.0
    gram = np.where(np.outer(varies, varies), cross[:-1, :-1] / np.outer(scale, scale), 0.0)
    with_target = np.where(varies, cross[:-1, -1] / scale, 0.0)
    return float(mean[-1]), np.linalg.solve(gram + alpha * np.eye(len(scale)), with_target), mean[:-1], scale


def number_weeks(rows: DataFrame, order: str) -> DataFrame:
    """The distinct weeks, numbered from 0 as ``_w``; one row a week."""
    return rows.select(order).distinct().withColumn("_w", F.row_number().over(Window.orderBy(order)) - 1)


def fit_pooled(rows: DataFrame, weeks: DataFrame, key: str, order: str, features: Sequence[str], target: str, *,
               alpha: float = 20.0, train: int = 228, horizon: int = 4) -> DataFrame:
    """One model per fold (``fold``, ``intercept``, ``coef``, ``mean``, ``scale``).

    Fold ``k`` trains on all rows of weeks ``[k * horizon, train + k * horizon)``.
    There are no folds with fewer than ``train + horizon`` weeks.
    """
    ship_with_tasks()
    columns, block = [*features, target], math.gcd(train, horizon)
    folds = max(0, (weeks.count() - train) // horizon)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple] = {}
        for batch in batches:
            for number, rows_ in batch.groupby("_b"):
                found = moments_of(rows_[columns].to_numpy(float))
                held[number] = found if number not in held else merged(
                    pd.DataFrame([held[number], found], columns=MOMENT_COLUMNS))
        yield pd.DataFrame([(number, *found) for number, found in held.items()], columns=["_b", *MOMENT_COLUMNS])

    def merge(group: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(group[0], *merged(frame))], columns=["_b", *MOMENT_COLUMNS])

    def fit(group: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(group[0], *ridge_from_moments(merged(frame), alpha))],
                            columns=["fold", "intercept", "coef", "mean", "scale"])

    numbered = rows.join(F.broadcast(weeks), order).select(F.floor(F.col("_w") / block).cast("int").alias("_b"), *columns)
    blocks = (numbered.mapInPandas(reduce, f"_b int, {MOMENTS}")
              .groupBy("_b").applyInPandas(merge, f"_b int, {MOMENTS}"))
    week = F.col("_b") * block
    first = F.greatest(F.lit(0), F.floor((week - train) / horizon).cast("int") + 1)
    last = F.least(F.lit(folds - 1), F.floor(week / horizon).cast("int"))
    training = blocks.where(first <= last).withColumn("fold", F.explode(F.sequence(first, last)))
    return training.groupBy("fold").applyInPandas(
        fit, "fold int, intercept double, coef array<double>, mean array<double>, scale array<double>")


def predict_pooled(rows: DataFrame, weeks: DataFrame, models: DataFrame, key: str, order: str,
                   features: Sequence[str], target: str, *, train: int = 228, horizon: int = 4) -> DataFrame:
    """Every row of a test week with ``y`` and the ``pred`` of the fold that tests it.

    Weeks and models are one row a calendar week at most, so both are broadcast.
    """
    tests = rows.join(F.broadcast(weeks), order).where(F.col("_w") >= train).select(
        key, order, F.floor((F.col("_w") - train) / horizon).cast("int").alias("fold"), F.col(target).alias("y"),
        *features)
    return tests.join(F.broadcast(models), "fold").select(key, order, "fold", "y", prediction(features).alias("pred"))
