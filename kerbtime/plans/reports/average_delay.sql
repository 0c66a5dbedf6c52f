-- The mean delay over the whole mart.
-- uses: mart_delays
SELECT count(*) AS arrivals, sum(delay)::BIGINT AS total_delay, avg(delay) AS avg_delay
FROM mart_delays
