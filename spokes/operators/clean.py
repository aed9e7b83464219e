"""Cleaning raw trips: durations, weekday and repaired station names and ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import coordinate_key, duration_seconds, strip_id_suffix, weekday_name

#: Column order of the cleaned trip table.
CLEAN_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at", "trip_duration",
    "trip_duration_seconds", "start_day_of_week", "start_station_name", "start_station_id",
    "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng",
    "member_type",
]


def clean_trips(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One cleaned row per raw trip; nothing is dropped or deduplicated.

    * ``trip_duration`` is ``ended_at - started_at`` as an interval and
      ``trip_duration_seconds`` its whole seconds; ``start_day_of_week`` is
      the English weekday of the start.
    * A missing start name takes the raw start id, else the coordinate key.
    * Station ids lose one trailing ``.0``; a missing id takes the coordinate key.
    * A missing end name takes the coordinate key only when the end id is
      missing too.
    * ``member_casual`` becomes ``member_type``.

    Every rule reads raw columns, never repaired ones, so they are all
    evaluated in one projection. ``keep`` names extra raw columns to carry
    through, such as ``source_file``.
    """
    start_name, start_id = F.col("start_station_name"), F.col("start_station_id")
    end_name, end_id = F.col("end_station_name"), F.col("end_station_id")
    start_key = coordinate_key("start_lat", "start_lng")
    end_key = coordinate_key("end_lat", "end_lng")
    return raw.select(
        "ride_id",
        "rideable_type",
        "started_at",
        "ended_at",
        (F.col("ended_at") - F.col("started_at")).alias("trip_duration"),
        duration_seconds("started_at", "ended_at").alias("trip_duration_seconds"),
        weekday_name("started_at").alias("start_day_of_week"),
        F.coalesce(start_name, start_id, start_key).alias("start_station_name"),
        F.coalesce(strip_id_suffix(start_id), start_key).alias("start_station_id"),
        F.when(end_name.isNull() & end_id.isNull(), end_key).otherwise(end_name).alias("end_station_name"),
        F.coalesce(strip_id_suffix(end_id), end_key).alias("end_station_id"),
        "start_lat",
        "start_lng",
        "end_lat",
        "end_lng",
        F.col("member_casual").alias("member_type"),
        *(keep or []),
    )


def positive_trips(trips: DataFrame) -> DataFrame:
    """Trips with a duration above zero; zero, negative and unknown durations are dropped."""
    return trips.where(F.col("trip_duration_seconds") > 0)
