-- The delay at each stop location.
-- uses: mart_delays
SELECT stop_lat, stop_lon, stop_lat || ',' || stop_lon AS location, count(*) AS arrivals,
       sum(delay)::BIGINT AS total_delay, avg(delay) AS avg_delay
FROM mart_delays
GROUP BY ALL
