-- One visit per trip and sequence number, with times in seconds.
-- uses: union_stop_times, stop_directory
WITH visits AS (
    SELECT trip_id, stop_sequence, stop_id, SECONDS(arrival_time) AS arrival_s,
           CASE WHEN SECONDS(departure_time) >= arrival_s THEN SECONDS(departure_time)
                ELSE arrival_s END AS departure_s
    FROM union_stop_times
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
      AND arrival_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, stop_sequence
                               ORDER BY arrival_s, departure_s, stop_id) = 1)
SELECT trip_id, stop_sequence,
       (row_number() OVER (PARTITION BY trip_id ORDER BY stop_sequence))::INT AS visit_no,
       stop_sequence = max(stop_sequence) OVER (PARTITION BY trip_id) AS is_last,
       stop_id, arrival_s, departure_s, stop_lat, stop_lon
FROM visits LEFT JOIN stop_directory USING (stop_id)
