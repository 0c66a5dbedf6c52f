-- The good lines of the poll files modified in one load window.
-- uses: landed_lines
SELECT * EXCLUDE (object_name, line_no, city_id, polled_at, modified_at, ping, good),
       TIMESTAMP '2026-05-13 20:00:00' AS loaded_at
FROM landed_lines
WHERE good AND modified_at >= loaded_at - INTERVAL 1450 MINUTE AND modified_at < loaded_at
