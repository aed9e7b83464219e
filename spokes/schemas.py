"""Declared schemas of the inputs and of the nested reports."""

from __future__ import annotations

from pyspark.sql import types as T

#: The 13 fields of a monthly trip file, in file order.
RAW_TRIP_FIELDS = T.StructType([
    T.StructField("ride_id", T.StringType(), False),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("start_station_id", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("end_station_id", T.StringType()),
    T.StructField("start_lat", T.DoubleType()),
    T.StructField("start_lng", T.DoubleType()),
    T.StructField("end_lat", T.DoubleType()),
    T.StructField("end_lng", T.DoubleType()),
    T.StructField("member_casual", T.StringType()),
])

#: The raw trip table: the 13 file fields plus the file each row came from.
RAW_TRIPS = T.StructType(RAW_TRIP_FIELDS.fields + [T.StructField("source_file", T.StringType(), False)])

STATION_OVERRIDES = T.StructType([
    T.StructField("station_name", T.StringType(), False),
    T.StructField("start_ids", T.StringType()),
    T.StructField("end_ids", T.StringType()),
])

#: A vault listing as the vault command line prints it, plus the auditing
#: account's permission.
VAULTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("can_manage", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
])

VAULT_ITEMS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("vault", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("category", T.StringType()),
    T.StructField("last_edited_by", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("additional_information", T.StringType()),
    T.StructField("urls", T.ArrayType(T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("primary", T.BooleanType()),
        T.StructField("href", T.StringType()),
    ]))),
    T.StructField("tags", T.ArrayType(T.StringType())),
])

VAULT_USERS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

WEBHOOK_RESPONSES = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DAY_METRIC = T.StructType([
    T.StructField("is_max_rides", T.BooleanType()),
    T.StructField("start_day_of_week", T.StringType()),
    T.StructField("day_count", T.LongType()),
    T.StructField("max_duration", T.StringType()),
    T.StructField("avg_duration", T.StringType()),
])

DAILY_SUMMARY = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("member_type", T.StringType()),
    T.StructField("day_metrics", T.ArrayType(DAY_METRIC)),
])

BIKE_USAGE = T.StructType([
    T.StructField("bike_type", T.StringType()),
    T.StructField("total_rides", T.LongType()),
])

TOP_STATION = T.StructType([
    T.StructField("station_name", T.StringType()),
    T.StructField("station_uuid", T.StringType()),
    T.StructField("total_rides", T.LongType()),
])

MEMBER_USAGE = T.StructType([
    T.StructField("member_type", T.StringType()),
    T.StructField("total_rides", T.LongType()),
    T.StructField("max_duration", T.StringType()),
    T.StructField("avg_duration", T.StringType()),
    T.StructField("bike_usage", T.ArrayType(BIKE_USAGE)),
    T.StructField("top_stations", T.ArrayType(TOP_STATION)),
])

MONTHLY_MEMBER_STATS = T.StructType([
    T.StructField("year_month", T.StringType()),
    T.StructField("member_usage", T.ArrayType(MEMBER_USAGE)),
])

TRIP_SAMPLE = T.StructType([
    T.StructField("index", T.LongType()),
    T.StructField("ride_id", T.StringType()),
    T.StructField("rideable_type", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("trip_duration_minutes", T.DoubleType()),
    T.StructField("start_day_of_week", T.StringType()),
    T.StructField("start_station_name", T.StringType()),
    T.StructField("end_station_name", T.StringType()),
    T.StructField("member_type", T.StringType()),
    T.StructField("start_station_uuid", T.StringType()),
    T.StructField("end_station_uuid", T.StringType()),
])
