-- The good lines of two loads, of which only the second knows two further fields.
-- uses: landed_lines
SELECT if(modified_at < TIMESTAMP '2026-05-13 20:00:00', 1, 2) AS load_no,
       epoch, trip_id, vehicle_id, latitude, longitude,
       if(load_no = 2, try_cast(ping ->> '$.position.odometer' AS DOUBLE), NULL) AS odometer,
       if(load_no = 2, ping ->> '$.occupancyStatus', NULL) AS occupancy_status
FROM landed_lines
WHERE good AND (load_no = 1 OR (
    coalesce(json_type(ping, '$.occupancyStatus'), 'NULL') IN ('VARCHAR', 'NULL')
    AND coalesce(json_type(ping, '$.position.odometer'), 'NULL')
        IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')))
