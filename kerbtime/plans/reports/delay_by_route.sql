-- The mean delay by reported route.
-- uses: mart_delays
SELECT route_id, count(*) AS arrivals, avg(delay) AS avg_delay FROM mart_delays GROUP BY ALL
