-- The mean delay by planned hour.
-- uses: mart_delays
SELECT planned_hour, hour_label, count(*) AS arrivals, avg(delay) AS avg_delay
FROM mart_delays
GROUP BY ALL
