-- The most buses on duty at once per route and day.
-- uses: vehicle_fixes
WITH duties AS (
    SELECT route_id, position_date, vehicle_id, trip_id,
           min(position_timestamp) AS began, max(position_timestamp) AS ended
    FROM vehicle_fixes
    WHERE trip_id IS NOT NULL AND route_id IS NOT NULL
    GROUP BY ALL),
instants AS (
    SELECT route_id, position_date, count(DISTINCT d.vehicle_id) AS peak, s.began AS peak_at
    FROM duties s JOIN duties d USING (route_id, position_date)
    WHERE s.began BETWEEN d.began AND d.ended
    GROUP BY ALL)
SELECT *
FROM (SELECT route_id, position_date, count(*) AS duties, count(DISTINCT vehicle_id) AS vehicles
      FROM duties
      GROUP BY ALL)
JOIN instants USING (route_id, position_date)
QUALIFY row_number() OVER (PARTITION BY route_id, position_date ORDER BY peak DESC, peak_at) = 1
