"""Weekly calendar labels.

Weeks are right-closed and right-labelled: a ``W-MON`` week runs from Tuesday
through all of Monday and carries that Monday's date; a ``W-FRI`` week runs
Saturday through Friday.  ``date_trunc('week')`` starts weeks on Monday and so
gives the wrong bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = {"MON": "MON", "TUE": "TUE", "WED": "WED", "THU": "THU", "FRI": "FRI",
             "SAT": "SAT", "SUN": "SUN"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_ending(c, day: str = "MON") -> Column:
    """The date on or after the date of ``c`` that falls on ``day``."""
    day = DAY_NAMES[day.upper()[:3]]
    return F.next_day(F.date_sub(F.to_date(_col(c)), 1), day)


def monday_on_or_after(c) -> Column:
    """``W-MON`` label of a date or timestamp."""
    return week_ending(c, "MON")


def friday_on_or_after(c) -> Column:
    """``W-FRI`` label of a date or timestamp."""
    return week_ending(c, "FRI")
