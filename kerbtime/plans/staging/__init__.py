"""Staging of positions, tracks and timetables: casting, local time conversion and deduplication."""
