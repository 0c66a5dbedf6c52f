-- The earliest mart row within 150 m for each trip, date and visit.
-- uses: punctuality_mart, stage_positions
SELECT trip_id, m.position_date, stop_sequence, stop_id, m.route_id, vehicle_id, stop_lat, stop_lon,
       planned_arrival_time, m.actual_arrival_time,
       date_diff('second', planned_arrival_time, m.actual_arrival_time) AS delay_seconds
FROM punctuality_mart m JOIN stage_positions USING (position_timestamp, trip_id)
WHERE min_distance <= 150
QUALIFY row_number() OVER (PARTITION BY trip_id, m.position_date, stop_sequence
                           ORDER BY position_timestamp, stop_id) = 1
