"""Derived tables used as inputs by most analyses."""

from pyspark.sql import DataFrame

from kerbtime.plans.punctuality import mart
from kerbtime.plans.staging import positions, schedule, timetable, tracks
from kerbtime.scratch import materialize
from kerbtime.sources.dataset import Dataset


class Views(Dataset):
    """A dataset with its staged tables. Each call recomputes its table from the inputs."""

    def pings(self) -> DataFrame:
        """Return the flattened raw log, with invalid epochs set to null."""
        return positions.dated_pings(self.position_log())

    def claims(self) -> DataFrame:
        """Return the `trip_id` of every raw ping, the cheapest input for hot key detection."""
        return self.pings().select("trip_id")

    def positions(self) -> DataFrame:
        """Return one ping per trip and second."""
        return positions.dedupe_positions(self.position_log(), self.zone)

    def fixes(self, motion: bool = True) -> DataFrame:
        """Return one validated ping per vehicle and second, with bearing and speed if `motion`."""
        return tracks.vehicle_fixes(self.position_log(), self.zone, motion)

    def schedule(self) -> DataFrame:
        """Return the stop times as published, joined to their stops' coordinates."""
        return schedule.locate_stop_times(self.stops(), self.stop_times())

    def directory(self) -> DataFrame:
        """Return one cleaned record per stop."""
        return timetable.stop_directory(self.stops())

    def visits(self) -> DataFrame:
        """Return one cleaned record per trip and stop sequence.

        The result is materialized because its estimated size would otherwise lead the optimiser
        to treat pings as the smaller side of joins.
        """
        return materialize(
            timetable.trip_visits(self.stops(), self.stop_times()), "visits"
        )

    def mart(self) -> DataFrame:
        """Return the punctuality mart."""
        return mart.punctuality(self.positions(), self.schedule())

    def arrivals(self) -> DataFrame:
        """Return one validated arrival per run and visit."""
        return mart.stop_arrivals(self.positions(), self.schedule())
