-- Each route's tied and distant matches, and its mean delay with and without distant ones.
-- uses: mart_delays
SELECT route_id, count(*) AS mart_rows,
       count(*) - count(DISTINCT (trip_id, position_date, stop_id)) AS extra_rows,
       count(*) FILTER (min_distance <= 150) AS near_rows,
       list_sort(list(min_distance))[(count(*) + 1) // 2] AS median_distance,
       max(min_distance) AS max_distance, avg(delay) AS avg_delay,
       avg(delay) FILTER (min_distance <= 150) AS near_avg_delay
FROM mart_delays
GROUP BY route_id
