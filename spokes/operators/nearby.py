"""Finds the nearest known station of bikes that were taken or left away from a dock.

Places are points on a sphere and are dealt into cubes of a grid in space, so
neighbours across the date line or a pole are neighbours here too. A place is
compared with the stations of its own and the adjoining cubes. If the nearest
of them is no farther than a cube is wide, no other can be nearer. Places
without such a station go on to cubes four times as wide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.operators.sizing import broadcast_if_small
from spokes.session import checkpointed

EARTH_M = 6_371_000.0
#: Stations this much farther than the nearest count as equally near.
TIE_M = 0.001
#: The first cubes, in metres. Most bikes are left within a few streets of a station.
FIRST_CUBE_M = 1_000.0


def _ends(trips: DataFrame) -> DataFrame:
    return trips.select(F.inline(F.array(*(
        F.struct(F.lit(side == "start").alias("is_start"), F.col(f"{side}_station_name").alias("name"), F.col(f"{side}_station_id").alias("id"),
                 F.col(f"{side}_lat").alias("lat"), F.col(f"{side}_lng").alias("lng")) for side in ("start", "end")))))


def known_stations(trips: DataFrame) -> DataFrame:
    """``station, lat, lng``: each station name with the mean coordinates of its trip ends."""
    return (_ends(trips).where("name is not null and lat is not null and lng is not null")
            .groupBy(F.col("name").alias("station")).agg(F.avg("lat").alias("lat"), F.avg("lng").alias("lng")))


def dockless_places(trips: DataFrame) -> DataFrame:
    """``lat, lng, trip_starts, trip_stops`` of the places where trips have neither station name nor id."""
    return (_ends(trips).where("name is null and id is null and lat is not null and lng is not null")
            .groupBy("lat", "lng").agg(F.count_if("is_start").alias("trip_starts"), F.count_if(~F.col("is_start")).alias("trip_stops")))


def _on_sphere(places: DataFrame, prefix: str) -> DataFrame:
    """Adds the place's coordinates in space, for a sphere of radius 1."""
    lat, lng = F.radians("lat"), F.radians("lng")
    return places.withColumns({f"{prefix}x": F.cos(lat) * F.cos(lng), f"{prefix}y": F.cos(lat) * F.sin(lng), f"{prefix}z": F.sin(lat)})


def _distance() -> Column:
    """Metres along the sphere between places p and s; exact for near and for opposite places."""
    def length(sign: int) -> Column:
        return F.sqrt(sum(((F.col(f"p{c}") + sign * F.col(f"s{c}")) ** 2 for c in "xyz"), F.lit(0.0)))

    return 2 * EARTH_M * F.atan2(length(-1), length(1))


def _near_pairs(places: DataFrame, known: DataFrame, width: float) -> DataFrame:
    """``lat, lng, station, distance`` of the stations in the cubes around each place; both sides come from :func:`_on_sphere`.

    Cubes are ``width`` wide, in radii of the earth, so every station within that distance is among them.
    """
    def cube(prefix: str) -> list[Column]:
        return [F.floor(F.col(f"{prefix}{c}") / width) for c in "xyz"]

    around = F.array(*(F.struct(*(F.lit(d).alias(c) for d, c in zip((i, j, k), "xyz", strict=True)))
                       for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)))
    near = places.select("lat", "lng", "px", "py", "pz", F.explode(around).alias("step")).select(
        "lat", "lng", "px", "py", "pz", *((at + F.col(f"step.{c}")).alias(f"c{c}") for at, c in zip(cube("p"), "xyz", strict=True)))
    dealt = known.select("*", *(at.alias(f"c{c}") for at, c in zip(cube("s"), "xyz", strict=True)))
    return near.join(broadcast_if_small(dealt), ["cx", "cy", "cz"]).select("lat", "lng", "station", _distance().alias("distance"))


def stations_within(places: DataFrame, stations: DataFrame, metres: float) -> DataFrame:
    """``lat, lng, station`` of every station at most ``metres`` from each of ``places(lat, lng)``."""
    pairs = _near_pairs(_on_sphere(places, "p"), _on_sphere(stations, "s").select("station", "sx", "sy", "sz"), metres / EARTH_M)
    return pairs.where(F.col("distance") <= metres).drop("distance")


def nearest_stations(places: DataFrame, stations: DataFrame) -> DataFrame:
    """``places(lat, lng, ...)`` with ``nearest_station`` and ``distance_m``, however far; both null if there are no stations.

    Of stations at most a millimetre farther than the nearest, the smallest
    name is taken.
    """
    found = []
    known = checkpointed(_on_sphere(stations, "s").select("station", "sx", "sy", "sz"))
    left = checkpointed(_on_sphere(places, "p"))
    width = FIRST_CUBE_M / EARTH_M
    anywhere = not known.isEmpty()
    while anywhere and not left.isEmpty():
        last = width > 2  # such cubes and their neighbours hold the whole sphere
        pairs = _near_pairs(left, known, width)
        best = checkpointed(pairs.groupBy("lat", "lng").agg(F.min("distance").alias("distance_m"))
                            .where(F.lit(last) | (F.col("distance_m") + TIE_M < width * EARTH_M)))
        # a straight line through the sphere is shorter than the way along it, so the bound also holds for cubes
        chosen = (pairs.join(best, ["lat", "lng"]).where(F.col("distance") <= F.col("distance_m") + TIE_M)
                  .groupBy("lat", "lng").agg(F.min("station").alias("nearest_station"), F.first("distance_m").alias("distance_m")))
        found.append(checkpointed(chosen))
        left = checkpointed(left.join(best, ["lat", "lng"], "left_anti"))
        width *= 4
    if not found:
        return places.select("*", F.lit(None).cast("string").alias("nearest_station"), F.lit(None).cast("double").alias("distance_m"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return places.join(every, ["lat", "lng"], "left")


def fill_dockless_ends(trips: DataFrame, located: DataFrame) -> DataFrame:
    """``trips`` whose dockless ends take the name of the nearest station; all else stays."""
    lookup = broadcast_if_small(located.select("lat", "lng", "nearest_station"))
    columns = trips.columns
    for side in ("start", "end"):
        name, lat, lng = f"{side}_station_name", f"{side}_lat", f"{side}_lng"
        dockless = F.col(name).isNull() & F.col(f"{side}_station_id").isNull()
        # only dockless ends have a place to look up, so the other trips are spread as they were
        place = lookup.select(F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), F.col("nearest_station").alias("_nearest"))
        trips = trips.join(place, dockless & (F.col(lat) == F.col("_lat")) & (F.col(lng) == F.col("_lng")), "left")
        trips = trips.withColumn(name, F.coalesce(name, "_nearest")).select(*columns)
    return trips
