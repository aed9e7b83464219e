"""The repeatable chart sample of trips, numbered chronologically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.functions import sampled
from spokes.operators.clean import positive_trips
from spokes.session import work_dir
from spokes.sources.tables import write_table

#: Column order of the sample, as the charts read it.
SAMPLE_COLUMNS = [
    "index", "ride_id", "rideable_type", "started_at", "ended_at", "trip_duration_minutes",
    "start_day_of_week", "start_station_name", "end_station_name", "member_type",
    "start_station_uuid", "end_station_uuid",
]

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def sample_trips(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of the trips, chosen by a hash of ``ride_id`` and ``seed``.

    Rows sharing a ride id are kept or dropped together, and the same rows
    are chosen on every run. The filter reads only ``ride_id``, so it is
    evaluated right after the scan.
    """
    return trips.where(sampled("ride_id", fraction, seed))


def chronological_index(df: DataFrame, order: list[Column], name: str = "index") -> DataFrame:
    """Numbers rows 1..n in ``order`` without gathering them into one partition.

    The rows are range-partitioned and sorted by ``order`` (Spark samples the
    key range, so a busy key range is split across tasks), each row gets its
    position within its partition, and the rows are written as a Parquet
    stage table so those positions are fixed. Partition sizes are counted
    from the position column alone, summed into offsets (one row per
    partition) and broadcast back. The stage table goes under the session's
    checkpoint folder, which must be on storage all executors share.
    """
    spark = df.sparkSession
    positioned = write_table(
        df.orderBy(*order).select("*", F.monotonically_increasing_id().alias("_row_id")),
        work_dir(spark, "chronological_index"))
    part = F.shiftright(F.col("_row_id"), _PARTITION_SHIFT)
    sizes = positioned.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    position = F.col("_row_id") - F.shiftleft(F.col("_part"), _PARTITION_SHIFT)
    # One row per partition: bounded by the partition count, so always broadcast.
    numbered = positioned.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + position + 1).alias(name),
        *[F.col(c) for c in df.columns])


def sample_rows(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """The sampled trips with a positive duration, with ``trip_duration_minutes``, unnumbered.

    Works on cleaned or enriched trips: enrichment never changes the rows,
    so both give the rows of the chart sample. Tables that only count or
    measure the sample read this and skip the station lookup and the global
    sort that the index needs.
    """
    return positive_trips(sample_trips(trips, fraction, seed)).withColumn(
        "trip_duration_minutes", F.col("trip_duration_seconds") / 60)


def trip_sample(enriched: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """The 12-column chart sample of enriched trips with a positive duration.

    ``index`` numbers rows by start time, then ride id, then end time, then
    the remaining columns, ascending with nulls first.
    ``trip_duration_minutes`` is the duration in seconds over 60.
    """
    rows = sample_rows(enriched, fraction, seed).select(
        "ride_id", "rideable_type", "started_at", "ended_at", "trip_duration_minutes",
        "start_day_of_week", "start_station_name", "end_station_name", "member_type",
        "start_station_uuid", "end_station_uuid")
    order = [F.col(c).asc_nulls_first() for c in (
        "started_at", "ride_id", "ended_at", "rideable_type", "trip_duration_minutes",
        "start_day_of_week", "start_station_name", "end_station_name", "member_type",
        "start_station_uuid", "end_station_uuid")]
    return chronological_index(rows, order).select(*SAMPLE_COLUMNS)
