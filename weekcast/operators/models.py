"""Standardise-then-fit linear models per key and fold.

The rows of one key are bounded by the calendar (one a week), so a key is one
Arrow group: its folds' statistics are taken around each fold's own mean, as
NumPy does on the training rows, and its ridge systems are solved stacked.
Rows are never copied per fold, and only fitted models leave the group.

The fitted model matches a standard scaler (training mean and population
standard deviation, scale 1 for a constant feature) followed by:

* ``linear``  least squares, minimum-norm when rank-deficient;
* ``ridge``   ``SSE + alpha * |b|^2``, intercept not penalised;
* ``lasso``   ``SSE / (2m) + alpha * |b|_1`` by coordinate descent, polished by an
  exact solve on the active set.

With an intercept it is the training mean of the target (the scaled features
are centred); without one it is 0 and the coefficients are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weekcast.session import ship_with_tasks

MODEL_TYPES = ("linear", "ridge", "lasso")
DEFAULT_ALPHA = {"linear": 0.0, "ridge": 1.0, "lasso": 1.0}
FINAL_FOLD = -1


def model_spec(model_type: str = "ridge", alpha: float | None = None, fit_intercept: bool = True) -> dict:
    """Validated model settings; the type is case-insensitive and an unknown type raises."""
    kind = str(model_type).strip().lower()
    if kind not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {', '.join(MODEL_TYPES)}")
    a = DEFAULT_ALPHA[kind] if alpha is None else float(alpha)
    return {"model": kind, "alpha": a, "fit_intercept": bool(fit_intercept)}


# ----------------------------------------------------------------------------- solve

def _lasso(C: np.ndarray, c: np.ndarray, alpha: float, tol: float = 1e-13, max_sweeps: int = 100000) -> np.ndarray:
    """Minimise 0.5 b'Cb - c'b + alpha |b|_1 by cyclic coordinate descent, then polish the active set."""
    p = len(c)
    b = np.zeros(p)
    diag = np.diag(C).copy()
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = c[j] - C[j] @ b + diag[j] * b[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            delta = max(delta, abs(new - b[j]))
            b[j] = new
        if delta <= tol * max(1.0, np.abs(b).max()):
            break
    else:
        raise RuntimeError(f"lasso did not converge in {max_sweeps} sweeps")
    active = np.flatnonzero(b)
    if active.size:
        sign = np.sign(b[active])
        try:
            exact = np.linalg.solve(C[np.ix_(active, active)], c[active] - alpha * sign)
        except np.linalg.LinAlgError:
            return b
        if np.all(np.sign(exact) == sign):
            trial = b.copy()
            trial[active] = exact
            grad = c - C @ trial
            inactive = np.setdiff1d(np.arange(p), active)
            if inactive.size == 0 or np.all(np.abs(grad[inactive]) <= alpha * (1 + 1e-9)):
                return trial
    return b


def training_ranges(n: int, train: int, horizon: int, expanding: bool = False) -> list[slice]:
    """The training rows of each fold of a series of ``n`` rows (see ``operators.folds``)."""
    return [slice(0 if expanding else k * horizon, train + k * horizon) for k in range(max(0, (n - train) // horizon))]


def standardised(X: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centred and scaled columns, their means and their scales; a constant column becomes 0."""
    mean, varies = X.mean(axis=0), X.min(axis=0) != X.max(axis=0)
    scale = np.where(varies, X.std(axis=0), 1.0)
    scale[scale == 0] = 1.0
    return np.where(varies, (X - mean) / scale, 0.0), mean, scale


def _coefficients(parts: list[tuple[np.ndarray, np.ndarray]], spec: dict) -> np.ndarray:
    """One row of coefficients for each (standardised features, centred target)."""
    kind, alpha = spec["model"], spec["alpha"]
    if kind == "lasso":
        return np.stack([_lasso(Z.T @ Z / len(Z), Z.T @ y / len(Z), alpha) for Z, y in parts])
    if kind == "linear" or not alpha:
        return np.stack([np.linalg.lstsq(Z, y, rcond=None)[0] for Z, y in parts])
    gram = np.stack([Z.T @ Z for Z, _ in parts]) + alpha * np.eye(parts[0][0].shape[1])
    return np.linalg.solve(gram, np.stack([Z.T @ y for Z, y in parts])[:, :, None])[:, :, 0]


def _explained(errors: np.ndarray, centred: np.ndarray) -> float | None:
    """1 - SSE / SST, or None for a target that does not vary."""
    total = centred @ centred
    return 1 - errors @ errors / total if total else None


def fit_folds(rows: DataFrame, keys: Sequence[str], order: str, features: Sequence[str], target: str,
              specs: Sequence[dict], train: int = 228, horizon: int = 4, *, expanding: bool = False,
              folds: str = "all", final: bool = False,
              left_out: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """One fitted model per (keys, fold, spec): intercept, standardised coefficients, mean and scale.

    ``folds`` is ``all``, ``last`` (only each key's last fold) or ``none``.
    ``final`` adds fold ``FINAL_FOLD``, fitted on all rows of keys that have a
    fold.  ``reg_alpha`` holds the spec's penalty, named apart from any feature;
    ``r2_train`` is the share of the training rows' variance that the fit explains.
    With ``left_out``, every model is fitted once without each named group of
    features; these have coefficient 0, and a column ``left_out`` has the name.
    """
    ship_with_tasks()
    keys, features, specs = list(keys), list(features), list(specs)
    first = {"all": 0, "last": -1, "none": None}[folds]
    arr = T.ArrayType(T.DoubleType())
    variants = [(name, [j for j, c in enumerate(features) if c not in group])
                for name, group in (left_out or {None: ()}).items()]
    schema = T.StructType([rows.schema[k] for k in keys] + [
        T.StructField("fold", T.IntegerType()), T.StructField("model", T.StringType()),
        T.StructField("reg_alpha", T.DoubleType()), T.StructField("fit_intercept", T.BooleanType()),
        T.StructField("intercept", T.DoubleType()), T.StructField("coef", arr),
        T.StructField("mean", arr), T.StructField("scale", arr), T.StructField("r2_train", T.DoubleType())]
        + ([T.StructField("left_out", T.StringType())] if left_out else []))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(order)
        X, y = frame[features].to_numpy(float), frame[target].to_numpy(float)
        every = list(enumerate(training_ranges(len(frame), train, horizon, expanding)))
        chosen = every[first:] if first is not None else []
        if final and every:
            chosen = [*chosen, (FINAL_FOLD, slice(None))]
        if not chosen:
            return pd.DataFrame(columns=schema.names)
        scaled = [standardised(X[part]) for _, part in chosen]
        levels = [y[part].mean() for _, part in chosen]
        parts = [(Z, y[part] - level) for (Z, _, _), (_, part), level in zip(scaled, chosen, levels, strict=True)]
        fits = []
        for spec, (name, kept) in product(specs, variants):
            coef = np.zeros((len(parts), len(features)))
            coef[:, kept] = _coefficients([(Z[:, kept], y) for Z, y in parts], spec)
            intercepts = levels if spec["fit_intercept"] else [0.0] * len(levels)
            fits.append(pd.DataFrame({
                "left_out": name,
                "fold": [fold for fold, _ in chosen], "model": spec["model"], "reg_alpha": float(spec["alpha"]),
                "fit_intercept": spec["fit_intercept"], "intercept": intercepts,
                "coef": list(coef), "mean": [mean for _, mean, _ in scaled], "scale": [scale for _, _, scale in scaled],
                "r2_train": [_explained(y + level - base - Z @ b, y) for (Z, y), level, base, b
                             in zip(parts, levels, intercepts, coef, strict=True)]}))
        return pd.concat(fits).assign(**{k: frame[k].iloc[0] for k in keys})[schema.names]

    return rows.select(*keys, order, *features, target).groupBy(*keys).applyInPandas(fit, schema)


def standardization(fits: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """(keys, fold, feature, mean, scale): training mean and population std (1 when constant)."""
    names = F.array(*[F.lit(c) for c in features]).alias("feature")
    return fits.select(*keys, "fold", F.inline(F.arrays_zip(names, "mean", "scale")))


def correlations(rows: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """(keys, feature_a, feature_b, abs_corr, ia, ib) over each key's rows that have both features.

    NULL with fewer than two such rows or when either feature is constant in them.
    """
    ship_with_tasks()
    keys, features = list(keys), list(features)
    ia, ib = np.triu_indices(len(features), 1)
    schema = T.StructType([rows.schema[k] for k in keys] + [
        T.StructField("feature_a", T.StringType()), T.StructField("feature_b", T.StringType()),
        T.StructField("abs_corr", T.DoubleType()), T.StructField("ia", T.IntegerType()),
        T.StructField("ib", T.IntegerType())])

    def correlate(frame: pd.DataFrame) -> pd.DataFrame:
        table = frame[features].astype(float).corr(min_periods=2).abs().to_numpy()
        pairs = pd.DataFrame({"feature_a": np.take(features, ia), "feature_b": np.take(features, ib),
                              "abs_corr": table[ia, ib], "ia": ia, "ib": ib})
        return pairs.assign(**{k: frame[k].iloc[0] for k in keys})[schema.names]

    return rows.select(*keys, *features).groupBy(*keys).applyInPandas(correlate, schema)


# ----------------------------------------------------------------------------- predict and score

def prediction(features: Sequence[str], coef: str = "coef", mean: str = "mean", scale: str = "scale",
               intercept: str = "intercept") -> Column:
    """``intercept + sum_j coef[j] * (x_j - mean[j]) / scale[j]`` as a native expression."""
    total = F.col(intercept)
    for j, c in enumerate(features):
        total = total + F.col(coef)[j] * (F.col(c) - F.col(mean)[j]) / F.col(scale)[j]
    return total


def regression_metrics(rows: DataFrame, keys: Sequence[str], y: str = "y", pred: str = "pred") -> DataFrame:
    """Pooled ``r2_oos = 1 - mse / var_pop(y)`` (NULL on zero variance), ``rmse_oos`` and ``n_oos``."""
    err = (F.col(y) - F.col(pred)) * (F.col(y) - F.col(pred))
    agg = rows.groupBy(*keys).agg(F.avg(err).alias("_mse"), F.var_pop(y).alias("_var"),
                                  F.count(F.col(y)).alias("n_oos"))
    r2 = F.lit(1.0) - F.try_divide(F.col("_mse"), F.when(F.col("_var") != 0, F.col("_var")))
    return agg.select(*keys, r2.alias("r2_oos"), F.sqrt("_mse").alias("rmse_oos"),
                      F.col("n_oos").cast("bigint"))
