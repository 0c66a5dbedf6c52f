-- Each route's daily delay, seven-day mean, value a week before and rank on the day.
-- uses: mart_delays
WITH daily AS (
    SELECT route_id, position_date, count(*) AS arrivals, sum(delay) AS total,
           sum(delay) / count(*) AS avg_delay
    FROM mart_delays
    WHERE route_id IS NOT NULL
    GROUP BY ALL)
SELECT route_id, position_date, arrivals, avg_delay,
       (SELECT sum(w.total) / sum(w.arrivals) FROM daily w
        WHERE w.route_id = d.route_id AND d.position_date - w.position_date BETWEEN 0 AND 6)
           AS avg_delay_7d,
       (SELECT w.avg_delay FROM daily w
        WHERE w.route_id = d.route_id AND d.position_date - w.position_date = 7) AS week_ago_delay,
       (rank() OVER (PARTITION BY position_date ORDER BY avg_delay DESC))::INT AS day_rank
FROM daily d
