"""Readers and writers for feed snapshots, landing files, timetable archives and Parquet tables."""
