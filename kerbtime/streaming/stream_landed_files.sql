-- Every good line of the poll files.
-- uses: landed_lines
SELECT * EXCLUDE (city_id, polled_at, modified_at, ping, good) FROM landed_lines WHERE good
