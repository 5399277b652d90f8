"""Ridge models whose penalty is chosen from each fold's own training rows.

The singular values of a fold's features give, for any penalty, the error that
leaving out each row in turn would have: a row's residual over one minus its
weight in its own prediction.  So no model is fitted again for a row, and all
penalties share one decomposition.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weekcast.operators.models import standardised, training_ranges
from weekcast.session import ship_with_tasks


def choose_penalty(Z: np.ndarray, y: np.ndarray, penalties: Sequence[float]) -> tuple[float, float, np.ndarray]:
    """The penalty of the least leave-one-out error, that error and the coefficients fitted to all rows.

    ``Z`` has centred columns and ``y`` is centred.  Of equal errors, the
    smaller penalty's counts.
    """
    u, s, vt = np.linalg.svd(Z, full_matrices=False)
    along, best = u.T @ y, None
    for penalty in sorted(penalties):
        kept = np.divide(s**2, s**2 + penalty, out=np.zeros_like(s), where=s > 0)
        weight = 1 / len(y) + u**2 @ kept
        error = np.sqrt(np.mean(((y - u @ (kept * along)) / (1 - weight))**2))
        if best is None or error < best[1]:
            best = penalty, error, vt.T @ (np.divide(kept, s, out=np.zeros_like(s), where=s > 0) * along)
    return best


def fit_chosen_penalties(rows: DataFrame, keys: Sequence[str], order: str, features: Sequence[str], target: str,
                         penalties: Sequence[float], train: int = 228, horizon: int = 4) -> DataFrame:
    """One ridge model per key and fold, as ``fit_folds`` gives them, with ``loo_rmse`` and its own ``reg_alpha``."""
    ship_with_tasks()
    keys, features, array = list(keys), list(features), T.ArrayType(T.DoubleType())
    schema = T.StructType([rows.schema[k] for k in keys] + [
        T.StructField("fold", T.IntegerType()), T.StructField("model", T.StringType()),
        T.StructField("reg_alpha", T.DoubleType()), T.StructField("loo_rmse", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()), T.StructField("coef", array), T.StructField("mean", array),
        T.StructField("scale", array)])

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame, found = frame.sort_values(order), []
        X, y = frame[features].to_numpy(float), frame[target].to_numpy(float)
        for fold, part in enumerate(training_ranges(len(frame), train, horizon)):
            Z, mean, scale = standardised(X[part])
            level = y[part].mean()
            penalty, error, coef = choose_penalty(Z, y[part] - level, penalties)
            found.append((*frame[keys].iloc[0], fold, "ridge", float(penalty), error, level, coef, mean, scale))
        return pd.DataFrame(found, columns=schema.names)

    return rows.select(*keys, order, *features, target).groupBy(*keys).applyInPandas(fit, schema)
