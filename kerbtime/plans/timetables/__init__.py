"""Contents of timetable archives and the changes between consecutive downloads."""
