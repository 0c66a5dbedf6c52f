-- Every line of the poll files that is not blank, with its fields and whether it is good.
WITH lines AS (
    SELECT object_name, city_id, make_timestamp(epoch_us(polled_at)) AS polled_at,
           make_timestamp(epoch_us(modified_at)) AS modified_at,
           generate_subscripts(string_split(content, chr(10)), 1) AS line_no,
           unnest(string_split(content, chr(10))) AS line
    FROM landed_files
    WHERE starts_with(object_name, 'realtime_poll_json/')),
parsed AS MATERIALIZED (
    SELECT * EXCLUDE (line), CASE WHEN json_valid(line) THEN line END AS ping
    FROM lines
    WHERE regexp_matches(line, '\S'))
SELECT *, try_cast(ping ->> '$.timestamp' AS BIGINT) AS epoch,
       ping ->> '$.trip.tripId' AS trip_id, ping ->> '$.trip.startTime' AS start_time,
       ping ->> '$.trip.startDate' AS start_date, ping ->> '$.trip.routeId' AS route_id,
       try_cast(ping ->> '$.position.latitude' AS DOUBLE) AS latitude,
       try_cast(ping ->> '$.position.longitude' AS DOUBLE) AS longitude,
       try_cast(ping ->> '$.position.bearing' AS DOUBLE) AS bearing,
       try_cast(ping ->> '$.position.speed' AS DOUBLE) AS speed,
       ping ->> '$.vehicle.id' AS vehicle_id, ping ->> '$.vehicle.licensePlate' AS license_plate,
       ping IS NOT NULL AND json_type(ping) = 'OBJECT'
       AND ((ping ->> '$.timestamp') IS NULL
            OR (epoch IS NOT NULL AND regexp_full_match(ping ->> '$.timestamp', '-?[0-9]+')))
       AND list_has_all(['OBJECT', 'NULL'], json_type(ping, ['$.trip', '$.position', '$.vehicle']))
       AND list_has_all(['VARCHAR', 'NULL'], json_type(ping, [
           '$.trip.tripId', '$.trip.startTime', '$.trip.startDate', '$.trip.routeId',
           '$.vehicle.id', '$.vehicle.licensePlate']))
       AND list_has_all(['DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'], json_type(ping, [
           '$.position.latitude', '$.position.longitude', '$.position.bearing',
           '$.position.speed'])) AS good
FROM parsed
