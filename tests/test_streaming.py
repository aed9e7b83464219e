"""The monthly-file stream: every row exactly once across restarts, late rows kept with their file."""

from __future__ import annotations

import os
import tempfile

from spokes.operators.clean import clean_trips
from spokes.sources import read_trips_csv
from spokes.streaming import clean_new_trip_files

HEADER = ("ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,"
          "end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual\n")

# Made-up monthly files; the March file carries a late February trip and a repeated row.
FILES = {
    "202402-tripdata.csv": "F1,classic_bike,2024-02-01 10:00:00,2024-02-01 10:10:00,A,1,B,2,41.9,-87.6,41.8,-87.7,member\n",
    "202403-tripdata.csv": ("M1,electric_bike,2024-03-01 10:00:00,2024-03-01 10:05:00,,,,,41.9,-87.6,41.8,-87.7,casual\n"
                            "L1,classic_bike,2024-02-29 23:50:00,2024-03-01 00:10:00,A,1.0,B,2,,,,,member\n"
                            "L1,classic_bike,2024-02-29 23:50:00,2024-03-01 00:10:00,A,1.0,B,2,,,,,member\n"),
    "202404-tripdata.csv": "P1,docked_bike,2024-04-02 08:00:00,2024-04-02 07:59:00,\"C, d\",3,A,1,,,,,casual\n",
}


def _drop(folder: str, name: str) -> None:
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(HEADER + FILES[name])


def test_stream_appends_each_file_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    incoming, out, ckpt = (os.path.join(root, p) for p in ("incoming", "cleaned", "checkpoint"))
    os.makedirs(incoming)
    _drop(incoming, "202402-tripdata.csv")
    first = clean_new_trip_files(spark, incoming, out, ckpt)
    assert first.count() == 1
    _drop(incoming, "202403-tripdata.csv")
    _drop(incoming, "202404-tripdata.csv")
    clean_new_trip_files(spark, incoming, out, ckpt)
    result = clean_new_trip_files(spark, incoming, out, ckpt)
    expected = clean_trips(read_trips_csv(spark, incoming), keep=["source_file"])
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))
    late = result.where("ride_id = 'L1'").collect()
    assert len(late) == 2 and {r.source_file for r in late} == {"202403-tripdata.csv"}
