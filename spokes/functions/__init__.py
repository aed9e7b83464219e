"""Column expressions shared by the operators.

Each helper returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so it runs inside whole-stage code generation.
"""

from spokes.functions.ages import age_days, iso_local_datetime
from spokes.functions.calendar import weekday_name, weekday_number, year_month
from spokes.functions.durations import (
    clock_text,
    duration_seconds,
    minutes_from_clock_text,
    rounded_mean,
)
from spokes.functions.sampling import sample_bucket, sampled
from spokes.functions.stations import coordinate_key, station_uuid, strip_id_suffix

__all__ = [
    "age_days",
    "clock_text",
    "coordinate_key",
    "duration_seconds",
    "iso_local_datetime",
    "minutes_from_clock_text",
    "rounded_mean",
    "sample_bucket",
    "sampled",
    "station_uuid",
    "strip_id_suffix",
    "weekday_name",
    "weekday_number",
    "year_month",
]
