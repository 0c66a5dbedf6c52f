-- Bunching, gaps and waiting time per route and stop.
-- uses: timed_arrivals
SELECT route_id, stop_id, count(*) AS headways,
       count(*) FILTER (actual_gap < 0.5 * planned_gap) AS bunched,
       count(*) FILTER (actual_gap > 1.5 * planned_gap) AS gapped,
       sum(planned_gap * planned_gap) / (2 * sum(planned_gap)) AS planned_wait,
       sum(actual_gap * actual_gap) / nullif(2 * sum(actual_gap), 0) AS actual_wait
FROM (SELECT route_id, stop_id, planned - lag(planned) OVER calls AS planned_gap,
             abs(actual - lag(actual) OVER calls) AS actual_gap
      FROM timed_arrivals
      WHERE route_id IS NOT NULL
      WINDOW calls AS (PARTITION BY route_id, stop_id, position_date
                       ORDER BY planned, trip_id, stop_sequence))
WHERE planned_gap BETWEEN 1 AND 1800
GROUP BY ALL
