"""Walk-forward evaluation with a user-supplied estimator (any object with ``fit`` and ``predict``).

The rows of one key are bounded by the calendar, so a key is one Arrow group
and its folds are slices of it; no row is copied per fold.  The estimator
factory is called once per fold, so no fitted state leaks between folds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weekcast.operators.models import training_ranges
from weekcast.session import ship_with_tasks


class StandardizedRidge:
    """Scaler (training mean, population std, 1 when constant) followed by ridge with an intercept.

    A small NumPy estimator usable as a custom estimator; it also serves as an
    independent check of the aggregated solver.
    """

    def __init__(self, alpha: float = 1.0):
        self.alpha = float(alpha)

    def fit(self, X: np.ndarray, y: np.ndarray) -> "StandardizedRidge":
        X, y = np.asarray(X, float), np.asarray(y, float)
        self.mean_ = X.mean(axis=0)
        std = X.std(axis=0)
        self.scale_ = np.where(std > 0, std, 1.0)
        Z = (X - self.mean_) / self.scale_
        self.intercept_ = y.mean()
        p = X.shape[1]
        self.coef_ = np.linalg.solve(Z.T @ Z + self.alpha * np.eye(p), Z.T @ (y - self.intercept_))
        return self

    def predict(self, X: np.ndarray) -> np.ndarray:
        Z = (np.asarray(X, float) - self.mean_) / self.scale_
        return self.intercept_ + Z @ self.coef_


def walk_forward_custom(rows: DataFrame, keys: Sequence[str], order: str, features: Sequence[str], target: str,
                        factory: Callable[[], object], train: int = 228, horizon: int = 4,
                        expanding: bool = False) -> DataFrame:
    """Predictions ``(keys, order, fold, y, pred)`` for the test rows of every fold."""
    ship_with_tasks()
    keys, features = list(keys), list(features)
    schema = T.StructType([rows.schema[k] for k in keys] + [
        rows.schema[order], T.StructField("fold", T.IntegerType()),
        T.StructField("y", T.DoubleType()), T.StructField("pred", T.DoubleType())])

    def fit_predict(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(order)
        X, y = frame[features].to_numpy(float), frame[target].to_numpy(float)
        parts = []
        for fold, part in enumerate(training_ranges(len(frame), train, horizon, expanding)):
            model = factory()
            model.fit(X[part], y[part])
            test = slice(part.stop, part.stop + horizon)
            parts.append(frame.iloc[test][[*keys, order]].assign(
                fold=fold, y=y[test], pred=np.asarray(model.predict(X[test]), float)))
        return pd.concat(parts) if parts else pd.DataFrame(columns=schema.names)

    return rows.select(*keys, order, *features, target).groupBy(*keys).applyInPandas(fit_predict, schema)
