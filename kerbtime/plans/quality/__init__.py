"""Data quality checks for the feeds, raw log, timetable and mart."""
