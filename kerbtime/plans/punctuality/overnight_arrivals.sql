-- The nearest ping to each intermediate visit per service day, if within 150 m.
-- uses: service_day_pings, trip_visits
SELECT trip_id, service_date, stop_sequence, stop_id,
       service_date::TIMESTAMP + to_seconds(arrival_s) AS planned_arrival_time, actual_arrival_time,
       date_diff('second', planned_arrival_time, actual_arrival_time) AS delay_seconds,
       DISTANCE(lat, lon, stop_lat, stop_lon) AS distance_m
FROM service_day_pings JOIN trip_visits USING (trip_id)
WHERE visit_no > 1 AND NOT is_last AND stop_lat IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id, service_date, stop_sequence
                           ORDER BY distance_m, position_timestamp) = 1 AND distance_m <= 150
