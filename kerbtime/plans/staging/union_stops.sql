-- The stops of both feeds, repeats included.
SELECT stop_id, stop_name, stop_lat, stop_lon, feed
FROM (SELECT *, 'main' AS feed FROM stops UNION ALL SELECT *, 'feeder' FROM stops_feeder)
