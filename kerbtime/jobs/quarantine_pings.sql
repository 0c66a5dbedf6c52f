-- The number of pings and vehicles per load and verdict.
-- uses: dated_pings, union_stop_times
SELECT loaded_at, verdict, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT *, CASE WHEN is_marker THEN 'marker'
                     WHEN epoch IS NULL THEN 'no_time'
                     WHEN position_timestamp > loaded_at THEN 'future'
                     WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
                     WHEN NOT USABLE(latitude, longitude) THEN 'bad_position'
                     WHEN trip_id IS NULL THEN 'no_trip'
                     WHEN trip_id IN (SELECT trip_id FROM union_stop_times) THEN 'ok'
                     ELSE 'unknown_trip' END AS verdict
      FROM dated_pings)
GROUP BY ALL
