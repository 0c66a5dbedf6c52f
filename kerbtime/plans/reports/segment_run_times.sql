-- Planned against actual running time between successive observed stops.
-- uses: timed_arrivals
SELECT from_stop_id, to_stop_id, count(*) AS passes,
       avg(planned_run) AS avg_planned, avg(actual_run) AS avg_actual,
       list_sort(list(actual_run))[(17 * count(*) + 19) // 20] AS p85_actual,
       sum(actual_run - planned_run)::BIGINT AS lost_seconds
FROM (SELECT stop_id AS from_stop_id, lead(stop_id) OVER run AS to_stop_id,
             lead(planned) OVER run - planned AS planned_run,
             lead(actual) OVER run - actual AS actual_run
      FROM timed_arrivals
      WINDOW run AS (PARTITION BY trip_id, position_date ORDER BY stop_sequence))
WHERE planned_run >= 0 AND actual_run >= 0
GROUP BY from_stop_id, to_stop_id
