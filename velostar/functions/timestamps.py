"""Wall-clock timestamps and exact durations.

Trip times are local wall-clock readings without a zone.  They are parsed to
``timestamp_ntz`` so that no session time zone or daylight-saving rule ever
shifts them, and durations are taken as exact microsecond differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shape: date, a space, time, and optionally 1 to 6 fraction digits.
WALLCLOCK_SHAPE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"
# The shape anchored to the whole text (\z: no trailing line break either).
WALLCLOCK_PATTERN = "^" + WALLCLOCK_SHAPE + r"\z"

MICROS_PER_MINUTE = 60_000_000


def parse_wallclock(col: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.f{1,6}]`` into ``timestamp_ntz``.

    Text of any other shape (a bare year, US-style dates, empty text) and
    impossible dates such as February 30 become null.  The shape is checked
    first because Spark's cast alone accepts partial values like ``2023``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(WALLCLOCK_PATTERN), c.try_cast("timestamp_ntz"))


def duration_micros(start: Column | str, end: Column | str) -> Column:
    """Exact wall-clock difference ``end - start`` in microseconds (bigint).

    Subtracting two ``timestamp_ntz`` values gives a day-time interval that
    does not depend on the session time zone; its decimal value is seconds
    with six fraction digits, which converts to microseconds without loss.
    Each timestamp is referenced once, so an expensive input (such as a parse)
    is not evaluated twice.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return ((e - s).cast("decimal(18,6)") * F.lit(1_000_000)).cast("bigint")


def micros_to_minutes(col: Column | str) -> Column:
    """Microseconds as fractional minutes (double)."""
    c = F.col(col) if isinstance(col, str) else col
    return c / F.lit(float(MICROS_PER_MINUTE))


def hour_start(col: Column | str) -> Column:
    """The wall-clock timestamp truncated to its hour, still ``timestamp_ntz``.

    ``date_trunc`` would return a zoned timestamp and shift the hour by the
    session's time zone; building the value from its parts does not.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
