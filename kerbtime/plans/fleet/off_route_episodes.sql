-- The series of three or more fixes over 200 m from the line through their trip's stops.
-- uses: vehicle_fixes, trip_visits
WITH segments AS (
    SELECT trip_id, stop_lat, stop_lon,
           lead(stop_lat) OVER trip AS end_lat, lead(stop_lon) OVER trip AS end_lon
    FROM trip_visits
    WHERE stop_lat IS NOT NULL
    WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
    QUALIFY end_lat IS NOT NULL),
laid_out AS (
    SELECT *, (stop_lon - longitude) * 111195 * cos(radians(latitude)) AS x,
           (stop_lat - latitude) * 111195 AS y,
           (end_lon - longitude) * 111195 * cos(radians(latitude)) - x AS dx,
           (end_lat - latitude) * 111195 - y AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy))) END AS along
    FROM vehicle_fixes JOIN segments USING (trip_id)),
offsets AS (
    SELECT vehicle_id, trip_id, position_date, position_timestamp,
           min(sqrt(pow(x + along * dx, 2) + pow(y + along * dy, 2))) AS offset_m
    FROM laid_out
    GROUP BY ALL)
SELECT vehicle_id, min(position_timestamp) AS started_at, max(position_timestamp) AS ended_at,
       trip_id, position_date, count(*) AS fixes, max(offset_m) AS max_offset_m
FROM (SELECT *, count(*) FILTER (offset_m <= 200) OVER (
                    PARTITION BY vehicle_id, trip_id, position_date
                    ORDER BY position_timestamp) AS episode
      FROM offsets)
WHERE offset_m > 200
GROUP BY vehicle_id, trip_id, position_date, episode
HAVING count(*) >= 3
