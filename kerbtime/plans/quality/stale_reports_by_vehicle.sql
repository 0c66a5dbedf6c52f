-- How old each bus's reports were when polled.
-- uses: landed_lines
SELECT city_id, vehicle_id, count(*) AS reports, count(*) - count(DISTINCT epoch) AS repeats,
       count(*) FILTER (age < 0) AS ahead, count(*) FILTER (age > 90) AS stale,
       list_sort(list(age))[(count(*) + 1) // 2] AS median_age
FROM (SELECT *, epoch_us(polled_at) // 1000000 - epoch AS age
      FROM landed_lines
      WHERE good AND vehicle_id IS NOT NULL AND epoch BETWEEN 0 AND 4000000000
        AND trip_id IS DISTINCT FROM 'TEST')
GROUP BY city_id, vehicle_id
