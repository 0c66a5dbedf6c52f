-- The earliest timely ping of each trip and service day that is over ten minutes late at a stop.
-- uses: dated_pings, trip_visits
WITH at_stops AS (
    SELECT trip_id, (local_time + to_seconds(43200 - start_s))::DATE AS service_date,
           position_timestamp AS alert_at, stop_sequence, stop_id,
           date_diff('second', service_date::TIMESTAMP, local_time) - arrival_s AS delay_seconds
    FROM dated_pings
    JOIN trip_visits USING (trip_id)
    JOIN (SELECT trip_id, arrival_s AS start_s FROM trip_visits WHERE visit_no = 1) USING (trip_id)
    WHERE is_timely AND stop_lat IS NOT NULL
      AND CASE WHEN USABLE(latitude, longitude)
               THEN DISTANCE(latitude, longitude, stop_lat, stop_lon) <= 100 END
    QUALIFY row_number() OVER (PARTITION BY trip_id, epoch, latitude, longitude
                               ORDER BY abs(delay_seconds), stop_sequence) = 1)
SELECT * FROM at_stops
WHERE delay_seconds > 600
QUALIFY row_number() OVER (PARTITION BY trip_id, service_date ORDER BY alert_at, stop_sequence) = 1
