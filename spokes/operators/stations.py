"""The station dimension and the attachment of station uuids to trips.

Stations are derived from cleaned trips: per station name and trip end the
distinct ids seen, paired across ends by name, corrected by hand-kept
overrides, checked for consistency and given a repeatable uuid.

Scale: both id lists come from one scan and an aggregate over
``(side, name, id)``, which Spark combines map-side, so a station holding a
large share of all rides costs no more than any other. The pairing of the
two ends is a second small aggregate rather than a join. The result has one
row per station name and is joined back to trips as a size-checked
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions import station_uuid
from spokes.operators.sizing import broadcast_if_small
from spokes.session import checkpointed

SIDES = ("start", "end")


def _trip_ends(trips: DataFrame, *keys: str) -> DataFrame:
    """Both ends of every trip as rows ``side, station_name, station_id`` after ``keys`` (two rows per trip)."""
    return trips.select(*keys, F.inline(F.array(
        F.struct(F.lit("start").alias("side"), F.col("start_station_name").alias("station_name"),
                 F.col("start_station_id").alias("station_id")),
        F.struct(F.lit("end").alias("side"), F.col("end_station_name").alias("station_name"),
                 F.col("end_station_id").alias("station_id")))))


def station_id_counts(trips: DataFrame, *keys: str) -> DataFrame:
    """Trip ends per side, station name and station id, and per ``keys``: ``side, station_name, station_id, rides``."""
    return _trip_ends(trips, *keys).groupBy(*keys, "side", "station_name", "station_id").agg(F.count(F.lit(1)).alias("rides"))


def station_id_report(trips: DataFrame) -> DataFrame:
    """Per trip end and distinct station name: its ids and its rides.

    Columns ``side, station_name, ids, rides``. ``ids`` holds the distinct
    non-null ids sorted by code point and joined by ``', '``, null when
    there are none. A null name is one group per side. Both ends come from
    one scan; the first aggregate over ``(side, name, id)`` is combined
    map-side, so a station holding a large share of all rides costs no more
    than any other.
    """
    return station_ids_of(station_id_counts(trips))


def station_ids_of(counts: DataFrame) -> DataFrame:
    """:func:`station_id_report` from :func:`station_id_counts`, whose rows may repeat for parts of the trips."""
    ids = F.array_sort(F.collect_set("station_id"))
    return counts.groupBy("side", "station_name").agg(
        F.when(F.size(ids) > 0, F.array_join(ids, ", ")).alias("ids"),
        F.sum("rides").alias("rides"))


def station_id_lists(trips: DataFrame, side: str) -> DataFrame:
    """One side of :func:`station_id_report`: ``station_name, ids, rides``."""
    if side not in SIDES:
        raise ValueError(f"side must be one of {SIDES}, not {side!r}")
    return station_id_report(trips).where(F.col("side") == side).drop("side")


def pair_station_sides(lists: DataFrame) -> DataFrame:
    """From :func:`station_id_report`: start and end id lists side by side, matched on equal non-null names.

    Columns ``start_name, start_ids, has_start, end_name, end_ids, has_end``:
    one row per name seen at either end (a full outer pairing), plus one row
    for unnamed starts and one for unnamed ends, which never match. Built as
    one aggregate over the per-side lists instead of a join.
    """
    is_start, is_end = F.col("side") == "start", F.col("side") == "end"
    # Unnamed stations are grouped per side; named ones pair across sides.
    unnamed_side = F.when(F.col("station_name").isNull(), F.col("side"))
    paired = lists.groupBy(F.col("station_name").alias("name"), unnamed_side.alias("unnamed_side")).agg(
        F.max(F.when(is_start, F.col("ids"))).alias("start_ids"),
        F.max(F.when(is_end, F.col("ids"))).alias("end_ids"),
        F.max(is_start).alias("has_start"),
        F.max(is_end).alias("has_end"))
    return paired.select(
        F.when(F.col("has_start"), F.col("name")).alias("start_name"), "start_ids",
        F.when(F.col("has_start"), F.lit(True)).alias("has_start"),
        F.when(F.col("has_end"), F.col("name")).alias("end_name"), "end_ids",
        F.when(F.col("has_end"), F.lit(True)).alias("has_end"))


def reconcile_station_ids(pairs: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Adds ``combined_start_ids`` and ``combined_end_ids``.

    Each is the non-null override for the start name, else the side's own
    list, else the other side's list.
    """
    if overrides is None:
        with_fix = pairs.select("*", F.lit(None).cast("string").alias("fix_start"),
                                F.lit(None).cast("string").alias("fix_end"))
    else:
        fixes = overrides.select(F.col("station_name").alias("fix_name"),
                                 F.col("start_ids").alias("fix_start"),
                                 F.col("end_ids").alias("fix_end"))
        with_fix = pairs.join(broadcast_if_small(fixes), pairs.start_name == fixes.fix_name, "left")
    return with_fix.select(
        *pairs.columns,
        F.coalesce("fix_start", "start_ids", "end_ids").alias("combined_start_ids"),
        F.coalesce("fix_end", "end_ids", "start_ids").alias("combined_end_ids"),
    )


def build_stations(trips: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """The station dimension: ``uuid, station_name, combined_start_ids, combined_end_ids, validation``.

    * ``station_name`` is the start name, else the reconciled start id list,
      so stations seen only as an end are named by their ids.
    * ``validation`` is true when both lists are present and equal.
    * ``uuid`` is the MD5 of ``'S:' + start name``, or ``'E:' + end name``
      for end-only rows, or ``'S'`` / ``'E'`` for the unnamed groups, laid
      out as a uuid; it is the same on every build.
    """
    return build_stations_of(station_id_report(trips), overrides)


def build_stations_of(lists: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """:func:`build_stations` from the id lists of both trip ends."""
    rows = reconcile_station_ids(pair_station_sides(lists), overrides)
    identity = (F.when(F.col("has_start") & F.col("start_name").isNotNull(),
                       F.concat(F.lit("S:"), F.col("start_name")))
                .when(F.col("has_start"), F.lit("S"))
                .when(F.col("end_name").isNotNull(), F.concat(F.lit("E:"), F.col("end_name")))
                .otherwise(F.lit("E")))
    return rows.select(
        station_uuid(identity).alias("uuid"),
        F.coalesce("start_name", "combined_start_ids").alias("station_name"),
        "combined_start_ids",
        "combined_end_ids",
        F.coalesce(F.col("combined_start_ids") == F.col("combined_end_ids"), F.lit(False)).alias("validation"),
    )


def station_lookup(stations: DataFrame) -> DataFrame:
    """One uuid per station name: the smallest, so a repeated name never repeats a trip."""
    return (stations.where(F.col("station_name").isNotNull())
            .groupBy("station_name").agg(F.min("uuid").alias("uuid")))


def attach_station_uuids(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Adds ``start_station_uuid`` and ``end_station_uuid`` by exact name; the row count is unchanged.

    The name-to-uuid lookup is checkpointed first: it is built once, its
    size is known before deciding to broadcast it, and both joins read it.
    """
    lookup = broadcast_if_small(checkpointed(station_lookup(stations)))
    starts = lookup.select(F.col("station_name").alias("_start_name"), F.col("uuid").alias("start_station_uuid"))
    ends = lookup.select(F.col("station_name").alias("_end_name"), F.col("uuid").alias("end_station_uuid"))
    return (trips
            .join(starts, trips.start_station_name == starts._start_name, "left")
            .join(ends, F.col("end_station_name") == ends._end_name, "left")
            .drop("_start_name", "_end_name"))


def station_validation_counts(stations: DataFrame) -> DataFrame:
    """Stations per validation value: ``validation, stations``."""
    return stations.groupBy("validation").agg(F.count(F.lit(1)).alias("stations"))


def unvalidated_stations(stations: DataFrame) -> DataFrame:
    """Stations whose start and end id lists disagree, by name (nulls first) for review."""
    return stations.where(~F.col("validation")).orderBy(F.col("station_name").asc_nulls_first(), "uuid")
