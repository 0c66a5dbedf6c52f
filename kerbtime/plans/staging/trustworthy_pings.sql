-- The pings that can be fixes. Of two in one second, the lesser `preference` is kept.
-- uses: dated_pings
SELECT *,
       rank() OVER (ORDER BY trip_id, route_id, latitude, longitude, bearing, speed) AS preference
FROM (SELECT vehicle_id, position_timestamp, position_date, trip_id, route_id, latitude, longitude,
             CASE WHEN bearing BETWEEN 0 AND 360 THEN bearing END AS bearing,
             CASE WHEN speed BETWEEN 0 AND 40 THEN speed END AS speed,
             epoch, local_time, is_timely
      FROM dated_pings
      WHERE NOT is_marker AND vehicle_id IS NOT NULL AND position_timestamp <= loaded_at
        AND USABLE(latitude, longitude))
