"""Structured Streaming jobs."""

from spokes.streaming.monthly_files import clean_new_trip_files, start_cleaning_stream, trip_file_stream

__all__ = ["clean_new_trip_files", "start_cleaning_stream", "trip_file_stream"]
