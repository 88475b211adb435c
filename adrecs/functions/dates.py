"""Day parsing for the raw ``date`` text of the logs.

A log row's day is valid when its text is ``yyyy-MM-dd``, optionally followed
by a space or ``T`` and a time of day (``HH:mm``, ``HH:mm:ss`` or
``HH:mm:ss.fraction``), and names a real calendar date.  Anything else --
``n/a``, ``31/03/2026``, ``2026-02-30``, null -- has no day.  The time part is
dropped: ranking works at day grain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a valid day text: a date, then optionally a time of day.
DAY_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: str | Column) -> Column:
    """DATE named by the log text, or null when the text is not a valid day.

    Plain ``yyyy-MM-dd`` text -- nearly every row -- takes a fast path
    without a regular expression: with a digit first and last and dashes at
    positions 5 and 8, ``try_cast`` accepts the text exactly when every other
    character is a digit and the date exists (``2026-02-30`` gives null).
    Longer text must match ``DAY_TEXT_PATTERN`` before its first ten
    characters are cast.  Year 0000 does not exist and is rejected.
    """
    t = _col(text)
    head = F.substring(t, 1, 10)
    n = F.length(t)

    def digit(pos: int) -> Column:
        return F.substring(t, pos, 1).between(F.lit("0"), F.lit("9"))

    plain = (n == 10) & (F.substring(t, 5, 1) == "-") & (F.substring(t, 8, 1) == "-") & digit(1) & digit(10)
    timed = (n > 10) & t.rlike(DAY_TEXT_PATTERN)
    shaped = (plain | timed) & (F.substring(t, 1, 4) != F.lit("0000"))
    return F.when(shaped, head.try_cast("date"))


def day_is_timed(text: str | Column) -> Column:
    """True when the text is a valid day that carries a time of day."""
    t = _col(text)
    return parse_day(t).isNotNull() & (F.length(t) > 10)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
