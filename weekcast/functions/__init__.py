"""Column expressions shared by the operators."""

from weekcast.functions.calendar import friday_on_or_after, monday_on_or_after, week_ending
from weekcast.functions.columns import nan_to_null, safe_div

__all__ = ["week_ending", "monday_on_or_after", "friday_on_or_after", "nan_to_null", "safe_div"]
