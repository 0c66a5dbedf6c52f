-- Delay totals for every mix of route, date and hour.
-- uses: mart_delays
SELECT grouping(route_id, position_date, planned_hour)::INT AS level,
       route_id, position_date, planned_hour,
       count(*) AS arrivals, sum(delay)::BIGINT AS total_delay, avg(delay) AS avg_delay
FROM mart_delays
GROUP BY CUBE (route_id, position_date, planned_hour)
HAVING count(*) > 0
