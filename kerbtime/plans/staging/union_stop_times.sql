-- The stop times of both feeds, repeats included.
SELECT trip_id, stop_id, stop_sequence, arrival_time, departure_time, stop_headsign, feed
FROM (SELECT *, 'main' AS feed FROM stop_times UNION ALL SELECT *, 'feeder' FROM stop_times_feeder)
