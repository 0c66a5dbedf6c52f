-- The pairs at a least distance, for intermediate stops planned in the service hours.
-- uses: ping_stop_pairs, min_stop_distance
SELECT position_timestamp, actual_arrival_time, planned_arrival_time, planned_departure_time,
       position_date, route_id, trip_id, stop_id, stop_sequence, longitude, latitude,
       stop_lon, stop_lat, min_distance
FROM ping_stop_pairs
SEMI JOIN min_stop_distance USING (trip_id, position_date, stop_id, min_distance)
WHERE stop_sequence NOT IN (1, max_stop_sequence) AND hour(planned_arrival_time) BETWEEN 5 AND 22
QUALIFY row_number() OVER (
    PARTITION BY position_timestamp, trip_id, stop_id
    ORDER BY stop_sequence, planned_arrival_time, planned_departure_time, stop_lon, stop_lat) = 1
