-- What each daily run whose window holds a poll file loads.
-- uses: poll_file_counts
SELECT run_time, count(*) AS files,
       count(*) FILTER (modified_at < run_time - INTERVAL 1 DAY) AS overlap_files,
       count(*) FILTER (polled_at < run_time - INTERVAL 1450 MINUTE) AS late_files,
       sum(pings)::BIGINT AS pings, sum(bad_lines)::BIGINT AS bad_lines
FROM (SELECT *, modified_at::DATE + to_hours(unnest([20, 44])) AS run_time FROM poll_file_counts)
WHERE modified_at >= run_time - INTERVAL 1450 MINUTE AND modified_at < run_time
GROUP BY run_time
