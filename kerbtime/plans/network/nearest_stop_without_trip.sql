-- The nearest stop within 500 m of each fix without a trip.
-- uses: vehicle_fixes, stop_directory
SELECT vehicle_id, position_timestamp, stop_id,
       if(stop_id IS NULL, NULL, DISTANCE(latitude, longitude, stop_lat, stop_lon)) AS distance_m
FROM (SELECT * FROM vehicle_fixes WHERE trip_id IS NULL)
LEFT JOIN (SELECT * FROM stop_directory WHERE stop_lat IS NOT NULL)
    ON DISTANCE(latitude, longitude, stop_lat, stop_lon) <= 500
QUALIFY row_number() OVER (PARTITION BY vehicle_id, epoch ORDER BY distance_m, stop_id) = 1
