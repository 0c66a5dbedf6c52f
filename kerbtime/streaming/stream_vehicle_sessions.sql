-- Each bus's timely pings, cut at silences of more than ten minutes.
-- uses: dated_pings
WITH gaps AS (
    SELECT *, epoch - lag(epoch) OVER (PARTITION BY vehicle_id ORDER BY epoch) AS gap
    FROM dated_pings
    WHERE is_timely AND vehicle_id IS NOT NULL)
SELECT vehicle_id, min(position_timestamp) AS started_at, max(position_timestamp) AS ended_at,
       count(DISTINCT epoch) AS reports, count(DISTINCT trip_id) AS trips
FROM (SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY vehicle_id ORDER BY epoch) AS spell
      FROM gaps)
GROUP BY vehicle_id, spell
