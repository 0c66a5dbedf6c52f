-- The fixes reached and left at more than 40 m/s.
-- uses: vehicle_tracks
SELECT vehicle_id, position_timestamp, trip_id, latitude, longitude,
       step_m / gap_seconds AS speed_in,
       lead(speed_in) OVER (PARTITION BY vehicle_id ORDER BY position_timestamp) AS speed_out
FROM vehicle_tracks
QUALIFY speed_in > 40 AND speed_out > 40
