-- Distinct reports, buses and trips per route in windows of 15 minutes, every five minutes.
-- uses: dated_pings
SELECT route_id, window_start, count(DISTINCT (vehicle_id, epoch)) AS reports,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT trip_id) AS trips
FROM (SELECT *, make_timestamp((epoch // 300 - unnest([0, 1, 2])) * 300000000) AS window_start
      FROM dated_pings
      WHERE is_timely AND route_id IS NOT NULL AND vehicle_id IS NOT NULL)
GROUP BY ALL
