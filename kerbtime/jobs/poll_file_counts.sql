-- Each poll file with its numbers of pings, bad lines and markers.
-- uses: landed_lines
SELECT object_name, f.city_id, make_timestamp(epoch_us(f.polled_at)) AS polled_at,
       make_timestamp(epoch_us(f.modified_at)) AS modified_at,
       count(*) FILTER (good) AS pings, count(*) FILTER (NOT good) AS bad_lines,
       count(*) FILTER (good AND trip_id = 'TEST') AS markers
FROM landed_files f LEFT JOIN landed_lines USING (object_name)
WHERE starts_with(object_name, 'realtime_poll_json/')
GROUP BY ALL
