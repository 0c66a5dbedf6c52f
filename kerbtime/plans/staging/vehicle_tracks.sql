-- Each fix with the time and distance from the vehicle's previous one.
-- uses: vehicle_fixes
SELECT * EXCLUDE (epoch, local_time, last_lat, last_lon),
       CASE WHEN last_lat IS NOT NULL THEN DISTANCE(last_lat, last_lon, latitude, longitude) END
           AS step_m
FROM (SELECT *, epoch - lag(epoch) OVER track AS gap_seconds,
             lag(latitude) OVER track AS last_lat, lag(longitude) OVER track AS last_lon
      FROM vehicle_fixes
      WINDOW track AS (PARTITION BY vehicle_id ORDER BY epoch))
