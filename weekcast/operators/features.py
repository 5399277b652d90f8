"""Feature specs: an ordered list of ``{type, column, ...}`` applied to a weekly table.

Seven types exist.  A spec's output name is built from its parameters, and
later specs may read earlier outputs because specs run in order.

==================  =============================================  ==========================
type                parameters                                     output
==================  =============================================  ==========================
lag                 column, lag (required; negative looks ahead)   ``{column}_lag_{lag}``
diff                column, lag=1                                  ``{column}_diff_{lag}``
rolling_mean        column, window                                 ``{column}_rm_{window}``
zscore              column, window                                 ``{column}_z_{window}``
momentum            column, window                                 ``{column}_mom_{window}``
latest_pct_change   column, eps (or epsilon)=1e-8                  ``{column}_latest_pct_change``
lagged_alpha        column (or alpha_col)='alpha', lags=[1], mas=[]  ``{column}_lag{L}``, ``{column}_ma{M}``
==================  =============================================  ==========================
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from weekcast.operators import windows as W

FEATURE_TYPES = ("lag", "diff", "rolling_mean", "zscore", "momentum", "latest_pct_change", "lagged_alpha")


def output_names(spec: dict) -> list[str]:
    """Columns a spec adds."""
    kind = spec.get("type")
    col = spec.get("column") or spec.get("alpha_col") or "alpha"
    if kind == "lag":
        return [f"{col}_lag_{spec['lag']}"]
    if kind == "diff":
        return [f"{col}_diff_{spec.get('lag', 1)}"]
    if kind == "rolling_mean":
        return [f"{col}_rm_{spec['window']}"]
    if kind == "zscore":
        return [f"{col}_z_{spec['window']}"]
    if kind == "momentum":
        return [f"{col}_mom_{spec['window']}"]
    if kind == "latest_pct_change":
        return [f"{col}_latest_pct_change"]
    if kind == "lagged_alpha":
        return ([f"{col}_lag{k}" for k in spec.get("lags", [1])]
                + [f"{col}_ma{m}" for m in spec.get("mas", [])])
    raise ValueError(f"unknown feature type {kind!r}; expected one of {', '.join(FEATURE_TYPES)}")


def validate_specs(specs: Iterable[dict]) -> None:
    """Fail on an unknown feature type before any work starts."""
    for spec in specs:
        output_names(spec)


def apply_feature(df: DataFrame, spec: dict, keys: Sequence[str], order: str = "week") -> DataFrame:
    """Apply one spec and return a new DataFrame."""
    kind = spec.get("type")
    keys = list(keys)
    if kind == "lagged_alpha":
        col = spec.get("column") or spec.get("alpha_col") or "alpha"
        return W.lag_ma_bank(df, col, spec.get("lags", [1]), spec.get("mas", []), keys, order)
    col = spec["column"]
    if kind == "lag":
        return W.lag(df, col, int(spec["lag"]), keys, order)
    if kind == "diff":
        return W.diff(df, col, int(spec.get("lag", 1)), keys, order)
    if kind == "rolling_mean":
        return W.rolling_mean(df, col, int(spec["window"]), keys, order)
    if kind == "zscore":
        return W.rolling_zscore(df, col, int(spec["window"]), keys, order)
    if kind == "momentum":
        return W.momentum(df, col, int(spec["window"]), keys, order)
    if kind == "latest_pct_change":
        eps = spec.get("eps", spec.get("epsilon", 1e-8))
        return W.latest_pct_change(df, col, float(eps), keys, order)
    raise ValueError(f"unknown feature type {kind!r}; expected one of {', '.join(FEATURE_TYPES)}")


def apply_feature_specs(df: DataFrame, specs: Sequence[dict], keys: Sequence[str],
                        order: str = "week") -> DataFrame:
    """Apply specs in order; all share one partitioning and ordering, so no extra shuffle."""
    validate_specs(specs)
    for spec in specs:
        df = apply_feature(df, spec, keys, order)
    return df
