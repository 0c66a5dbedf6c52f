-- The sequence number of each trip's last known stop.
-- uses: build_schedule
SELECT DISTINCT trip_id, max_stop_sequence FROM build_schedule WHERE trip_id IS NOT NULL
