-- The speed of buses in service by cell and hour.
-- uses: vehicle_fixes
WITH in_service AS (
    SELECT *, floor(latitude * 256)::BIGINT AS cell_y, floor(longitude * 256)::BIGINT AS cell_x
    FROM vehicle_fixes
    WHERE trip_id IS NOT NULL AND speed IS NOT NULL)
SELECT cell_y, cell_x, hour(local_time)::INT AS local_hour, count(*) AS fixes,
       count(DISTINCT vehicle_id) AS vehicles, count(*) FILTER (speed = 0) AS halted,
       avg(speed) AS avg_speed, free_speed
FROM in_service
JOIN (SELECT cell_y, cell_x, list_sort(list(speed))[(17 * count(*) + 19) // 20] AS free_speed
      FROM in_service
      GROUP BY cell_y, cell_x) USING (cell_y, cell_x)
GROUP BY ALL
