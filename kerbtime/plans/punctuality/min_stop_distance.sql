-- The least distance per trip, date, stop and route.
-- uses: ping_stop_pairs
SELECT trip_id, position_date, stop_id, route_id, min(min_distance) AS min_distance
FROM ping_stop_pairs
GROUP BY ALL
