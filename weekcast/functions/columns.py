"""Null-safe arithmetic.

Spark counts NaN as a value and orders it above every number, and ANSI
division by zero raises.  The library treats NaN as missing and turns every
ratio with a zero or missing divisor into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_div(a, b) -> Column:
    """``a / b`` with NULL instead of an error or infinity when ``b`` is 0."""
    return F.try_divide(_col(a), _col(b))
