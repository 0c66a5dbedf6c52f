-- Pings with the types of a position. Of two with one key, the lesser `preference` is kept.
-- uses: dated_pings
SELECT *, rank() OVER (ORDER BY vehicle_id, route_id, latitude, longitude, bearing, speed,
                                vehicle_license_plate) AS preference
FROM (SELECT position_timestamp, position_date, local_time AS actual_arrival_time,
             trip_id, route_id,
             try_cast(latitude AS DECIMAL(38, 9)) AS latitude,
             try_cast(longitude AS DECIMAL(38, 9)) AS longitude,
             try_cast(bearing AS DECIMAL(38, 9)) AS bearing,
             try_cast(speed AS DECIMAL(38, 9)) AS speed,
             vehicle_id, license_plate AS vehicle_license_plate, loaded_at
      FROM dated_pings)
