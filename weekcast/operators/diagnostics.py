"""Data-quality and collinearity diagnostics as tables.

Null counts are one aggregation, the null-row report is an array expression
per row and the most correlated pairs are one window per series, so none of
them moves data through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, nulls) for columns with at least one NULL, most nulls first, then by name."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = counts.unpivot([], list(columns), "column", "nulls")
    return (long.filter(F.col("nulls") > 0)
                .select("column", F.col("nulls").cast("bigint"))
                .orderBy(F.desc("nulls"), F.asc("column")))


def row_nulls(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Every row's number of NULLs among ``columns``, and in which, in column order."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return df.select(*keys, names.alias("nan_columns")).select(*keys, F.size("nan_columns").alias("num_nans"), "nan_columns")


def null_rows(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows with at least one NULL among ``columns``: how many and which, in column order."""
    return row_nulls(df, keys, columns).filter(F.col("num_nans") > 0)


def top_correlated_pairs(corr: DataFrame, keys: Sequence[str], top_n: int = 10) -> DataFrame:
    """The ``top_n`` pairs per key by abs_corr, ties by feature-list order; NULL correlations dropped."""
    w = Window.partitionBy(*keys).orderBy(F.desc("abs_corr"), F.asc("ia"), F.asc("ib"))
    ranked = corr.filter(F.col("abs_corr").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top_n).select(*keys, "rank", "feature_a", "feature_b", "abs_corr")
