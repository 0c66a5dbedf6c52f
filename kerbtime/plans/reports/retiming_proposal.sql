-- The median arrival at each visit, kept from running backward along the trip.
-- uses: timed_arrivals
WITH typical AS (
    SELECT trip_id, stop_sequence, count(*) AS days, min(planned % 86400) AS planned_s,
           list_sort(list(actual % 86400))[(count(*) + 1) // 2] AS median_s
    FROM timed_arrivals
    GROUP BY trip_id, stop_sequence
    HAVING count(*) >= 3)
SELECT *, strftime(make_timestamp(1000000 * max(median_s) OVER trip), '%H:%M:%S') AS proposed_time,
       max(median_s) OVER trip - planned_s AS shift_seconds
FROM typical
WINDOW trip AS (PARTITION BY trip_id ORDER BY stop_sequence)
