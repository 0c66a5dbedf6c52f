-- When the straight leg between two pings came nearest to each intermediate visit.
-- uses: located_positions, trip_visits
WITH legs AS (
    SELECT *, date_diff('second', position_date::TIMESTAMP, actual_arrival_time) AS start_s,
           lead(lat) OVER run AS end_lat, lead(lon) OVER run AS end_lon,
           date_diff('second', position_timestamp, lead(position_timestamp) OVER run) AS duration
    FROM located_positions
    WINDOW run AS (PARTITION BY trip_id, position_date ORDER BY position_timestamp)),
laid_out AS (
    SELECT *, (lon - stop_lon) * 111195 * cos(radians(stop_lat)) AS x,
           (lat - stop_lat) * 111195 AS y,
           (end_lon - stop_lon) * 111195 * cos(radians(stop_lat)) - x AS dx,
           (end_lat - stop_lat) * 111195 - y AS dy,
           CASE WHEN dx = 0 AND dy = 0 THEN 0
                ELSE least(1, greatest(0, -(x * dx + y * dy) / (dx * dx + dy * dy))) END AS along
    FROM legs JOIN trip_visits USING (trip_id)
    WHERE duration <= 120 AND visit_no > 1 AND NOT is_last AND stop_lat IS NOT NULL)
SELECT trip_id, position_date, stop_sequence, stop_id, start_s + along * duration AS passed_s,
       round(100 * sqrt(pow(x + along * dx, 2) + pow(y + along * dy, 2)))::BIGINT AS distance_cm
FROM laid_out
QUALIFY row_number() OVER (PARTITION BY trip_id, position_date, stop_sequence
                           ORDER BY distance_cm, position_timestamp) = 1 AND distance_cm <= 10000
