-- Every stop time with every row of its stop, and the trip's last known stop.
-- uses: union_stops, union_stop_times
SELECT stop_id, stop_name, stop_lat, stop_lon, arrival_time, departure_time, trip_id, stop_sequence,
       CASE WHEN trip_id IS NOT NULL THEN max(stop_sequence) OVER (PARTITION BY trip_id) END
           AS max_stop_sequence
FROM union_stop_times JOIN union_stops USING (stop_id)
