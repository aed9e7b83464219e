"""Ages of items from ISO 8601 update times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400 * 1_000_000

# An ISO 8601 date, optionally followed by a time (with an optional fraction)
# and a zone designator ("Z" or an offset).
ISO_8601 = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?))?"
    r"(?:Z|z|[+-]\d{2}(?::?\d{2})?)?$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_local_datetime(text: Column | str) -> Column:
    """The date and time written in ISO 8601 text, with any zone discarded.

    ``2024-03-02T23:00:00-06:00`` gives ``2024-03-02 23:00:00``: the offset is
    dropped, not applied. Text that is not ISO 8601, or names a date that
    does not exist, gives null.
    """
    text = _col(text)
    date_part = F.regexp_extract(text, ISO_8601, 1)
    time_part = F.regexp_replace(F.regexp_extract(text, ISO_8601, 2), ",", ".")
    local = F.concat(date_part, F.lit(" "),
                     F.when(time_part == "", F.lit("00:00:00")).otherwise(time_part))
    return F.when(text.rlike(ISO_8601), local.try_cast("timestamp_ntz"))


def age_days(ts: Column | str, as_of: dt.datetime | str) -> Column:
    """Whole days elapsed from ``ts`` to ``as_of``, floored (negative for later times)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    # A text literal keeps the wall-clock value whatever the session zone.
    as_of_ntz = F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", _col(ts), as_of_ntz)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("long")
