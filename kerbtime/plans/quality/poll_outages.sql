-- The breaks between successful polls, and the failed polls in them.
-- uses: poll_file_counts
WITH gaps AS (
    SELECT city_id, lag(polled_at) OVER (PARTITION BY city_id ORDER BY polled_at) AS last_good,
           polled_at AS next_good
    FROM (SELECT DISTINCT city_id, polled_at FROM poll_file_counts WHERE markers = 0))
SELECT *, (epoch_us(next_good) - epoch_us(last_good)) // 1000000 AS gap_seconds,
       (SELECT count(*) FROM poll_file_counts f
        WHERE f.city_id = gaps.city_id AND markers > 0
          AND polled_at > last_good AND polled_at < next_good) AS failed_polls
FROM gaps
WHERE next_good > last_good + INTERVAL 30 SECOND
