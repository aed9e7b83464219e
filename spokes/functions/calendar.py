"""Calendar columns of a trip start.

Trip timestamps are wall-clock values without a zone (``timestamp_ntz``).
Everything here reads the calendar date first, so no value passes through
the session time zone (where a wall-clock time inside a daylight-saving gap
would shift by an hour).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp."""
    return F.date_format(F.to_date(_col(ts)), "yyyy-MM")


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, ``Sunday`` to ``Saturday``."""
    return F.date_format(F.to_date(_col(ts)), "EEEE")


def weekday_number(ts: Column | str) -> Column:
    """Weekday number with Sunday = 1 and Saturday = 7."""
    return F.dayofweek(F.to_date(_col(ts)))
