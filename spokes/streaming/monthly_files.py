"""Incremental cleaning of monthly trip files as they arrive.

A file stream source watches a folder of CSV trip files; every new file is
read with the declared schema, cleaned, tagged with its file name and
appended to a Parquet table. Progress lives in the checkpoint folder and the
file sink's commit log, so a restart resumes where it stopped and no row is
lost or written twice. Late trips (started in an earlier month) stay with
the file they arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokes.operators.clean import clean_trips
from spokes.schemas import RAW_TRIP_FIELDS
from spokes.sources.exports import restore_empty_strings
from spokes.sources.trips_csv import TRIP_READ_OPTIONS, require_not_null


def trip_file_stream(spark: SparkSession, input_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of raw trips from new CSV files in ``input_dir``, with ``source_file``."""
    raw = (spark.readStream.schema(RAW_TRIP_FIELDS)
           .options(**TRIP_READ_OPTIONS)
           .option("multiLine", "true")
           .option("maxFilesPerTrigger", files_per_batch)
           .csv(input_dir))
    rows = restore_empty_strings(raw).select("*", F.col("_metadata.file_name").alias("source_file"))
    return require_not_null(rows, ["ride_id"], "trip file")


def start_cleaning_stream(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                          files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Starts appending cleaned trips from new files to the Parquet table at ``output_dir``.

    With ``available_now`` the query processes every file present, in
    batches of ``files_per_batch``, and then stops; otherwise it keeps
    watching the folder.
    """
    cleaned = clean_trips(trip_file_stream(spark, input_dir, files_per_batch), keep=["source_file"])
    writer = (cleaned.writeStream.format("parquet")
              .option("path", output_dir)
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def clean_new_trip_files(spark: SparkSession, input_dir: str, output_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Processes every file not yet processed, waits for it, and returns the cleaned table."""
    query = start_cleaning_stream(spark, input_dir, output_dir, checkpoint_dir, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output_dir)
