-- The share of distinct occupancy reports without a free seat, per route and local hour.
-- uses: landed_lines
SELECT route_id, hour(timezone('Asia/Kuala_Lumpur', to_timestamp(epoch)))::INT AS local_hour,
       count(DISTINCT (vehicle_id, epoch)) AS reports,
       count(DISTINCT (vehicle_id, epoch)) FILTER ((ping ->> '$.occupancyStatus')
           IN ('STANDING_ROOM_ONLY', 'CRUSHED_STANDING_ROOM_ONLY', 'FULL')) AS crowded,
       crowded / reports AS crowded_share
FROM landed_lines
WHERE good AND json_type(ping, '$.occupancyStatus') = 'VARCHAR'
  AND coalesce(json_type(ping, '$.position.odometer'), 'NULL')
      IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')
  AND epoch BETWEEN 0 AND 4000000000 AND vehicle_id IS NOT NULL AND route_id IS NOT NULL
  AND trip_id IS DISTINCT FROM 'TEST'
GROUP BY route_id, local_hour
