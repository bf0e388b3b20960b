"""Readers for the trip tables and the Parquet/CSV/catalog storage helpers."""

from triplake.sources.tables import read_taxi_zones, read_trip_files, read_trip_records

__all__ = ["read_trip_records", "read_trip_files", "read_taxi_zones"]
