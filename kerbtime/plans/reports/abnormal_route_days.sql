-- Each route's daily delay against the median and spread of its days.
-- uses: stop_arrivals
WITH daily AS (
    SELECT route_id, position_date, avg(delay_seconds) AS day_delay
    FROM stop_arrivals
    WHERE route_id IS NOT NULL
    GROUP BY ALL),
usual AS (
    SELECT route_id, list_sort(list(day_delay))[(count(*) + 1) // 2] AS usual_delay
    FROM daily
    GROUP BY route_id
    HAVING count(*) >= 5),
spreads AS (
    SELECT route_id, usual_delay,
           list_sort(list(abs(day_delay - usual_delay)))[(count(*) + 1) // 2] AS spread
    FROM daily JOIN usual USING (route_id)
    GROUP BY route_id, usual_delay)
SELECT *, (day_delay - usual_delay) / greatest(30, 1.4826 * spread) AS score,
       score > 3.5 AS abnormal
FROM daily JOIN spreads USING (route_id)
