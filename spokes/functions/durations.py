"""Trip durations: whole seconds, clock-style text and minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole seconds from ``start`` to ``end``, truncated toward zero.

    Taken from the interval ``end - start``, which for zone-less timestamps
    never involves the session time zone.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("long")


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """``total / count`` rounded half away from zero to a whole number.

    Null when ``count`` is zero or null. Taking the sum and count separately
    lets partial aggregates be rolled up without averaging averages.
    """
    total, count = _col(total), _col(count)
    return F.when(count > 0, F.round(total / count).cast("long"))


def clock_text(seconds: Column | str) -> Column:
    """Seconds printed as ``HH:MM:SS`` of the time of day they reach.

    The text wraps at 24 hours, as a time of day does: 90,000 s prints as
    ``01:00:00`` and -5 s as ``23:59:55``. Null stays null.
    """
    seconds = _col(seconds)
    of_day = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    hours = F.floor(of_day / 3600)
    minutes = F.floor(F.pmod(of_day, F.lit(3600)) / 60)
    secs = F.pmod(of_day, F.lit(60))
    return F.when(seconds.isNotNull(), F.format_string("%02d:%02d:%02d", hours, minutes, secs))


def minutes_from_clock_text(text: Column | str) -> Column:
    """``HH:MM:SS`` text read back as minutes: hours × 60 + minutes + seconds / 60."""
    parts = F.split(_col(text), ":")
    return (F.element_at(parts, 1).cast("double") * 60
            + F.element_at(parts, 2).cast("double")
            + F.element_at(parts, 3).cast("double") / 60)
