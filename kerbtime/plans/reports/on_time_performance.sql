-- Early, on-time and late arrivals per route and day.
-- uses: stop_arrivals
SELECT route_id, position_date, count(*) AS arrivals,
       count(*) FILTER (delay_seconds < -60) AS early,
       count(*) FILTER (delay_seconds BETWEEN -60 AND 300) AS on_time,
       count(*) FILTER (delay_seconds > 300) AS late,
       on_time / arrivals AS on_time_share,
       list_sort(list(delay_seconds))[(arrivals + 1) // 2] AS p50_seconds,
       list_sort(list(delay_seconds))[(9 * arrivals + 9) // 10] AS p90_seconds
FROM stop_arrivals
GROUP BY route_id, position_date
