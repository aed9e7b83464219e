"""Data-quality views of the raw trip table.

Monthly trip files are delivered as they are: a trip can arrive in a later
month's file, rows can be repeated exactly, and a ride id can be reused by a
different trip. Cleaning keeps every row, so these views show how much of
that there is. Each is one aggregate combined map-side, so a busy file or a
ride id repeated many times costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.functions import year_month
from spokes.operators.sizing import broadcast_if_small
from spokes.schemas import RAW_TRIP_FIELDS
from spokes.session import checkpointed

# A monthly file name starts with the year and month it covers: YYYYMM.
FILE_MONTH = r"^(\d{4})(\d{2})"


def file_month(source_file: Column | str) -> Column:
    """``YYYY-MM`` of the month a monthly file covers, from its name; null if the name has none."""
    name = F.col(source_file) if isinstance(source_file, str) else source_file
    year, month = F.regexp_extract(name, FILE_MONTH, 1), F.regexp_extract(name, FILE_MONTH, 2)
    return F.when(year != "", F.concat(year, F.lit("-"), month))


def late_trip_counts(raw: DataFrame) -> DataFrame:
    """Per delivered file: its rows, and how many started before or after the month it covers.

    Columns ``source_file, file_month, rides, late_rides, future_rides,
    unknown_start_rides``. Late rows stay in the file they came in; this
    only counts them.
    """
    started = year_month("started_at")
    covered = file_month("source_file")
    return (raw.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("rides"),
                 F.count_if(started < covered).alias("late_rides"),
                 F.count_if(started > covered).alias("future_rides"),
                 F.count_if(F.col("started_at").isNull()).alias("unknown_start_rides"))
            .select("source_file", file_month("source_file").alias("file_month"), "rides", "late_rides",
                    "future_rides", "unknown_start_rides")
            .orderBy("source_file"))


def repeated_ride_ids(raw: DataFrame) -> DataFrame:
    """Ride ids on more than one row: ``ride_id, rides, distinct_trips, files``.

    ``distinct_trips`` counts the different contents of the 13 declared
    fields (nulls compare equal), so an exact repeat adds a ride but not a
    trip, and a reused id shows more than one trip. ``files`` counts the
    files the id was delivered in.
    """
    fields = RAW_TRIP_FIELDS.fieldNames()
    # counts per id alone are small rows; only rows of repeated ids are shuffled whole
    repeated = checkpointed(raw.groupBy("ride_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("ride_id"))
    per_content = raw.join(broadcast_if_small(repeated), "ride_id", "left_semi").groupBy(*fields, "source_file").agg(F.count(F.lit(1)).alias("n"))
    trip = F.struct(*[c for c in fields if c != "ride_id"])
    return (per_content.groupBy("ride_id")
            .agg(F.sum("n").alias("rides"),
                 F.count_distinct(trip).alias("distinct_trips"),
                 F.count_distinct("source_file").alias("files"))
            .orderBy(F.col("rides").desc(), "ride_id"))
