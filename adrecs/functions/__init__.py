"""Column expressions used across the library; all are built-in Spark functions."""

from adrecs.functions.dates import day_is_timed, parse_day, utc_date
from adrecs.functions.metrics import click_through_rate

__all__ = ["parse_day", "day_is_timed", "utc_date", "click_through_rate"]
