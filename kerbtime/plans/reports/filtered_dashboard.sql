-- The four reports for one week, over all routes and over the trunk route.
-- uses: mart_delays
WITH selected AS (
    SELECT *, unnest(if(route_id = 'X1', ['all', 'trunk'], ['all'])) AS selection
    FROM mart_delays
    WHERE position_date BETWEEN DATE '2026-05-05' AND DATE '2026-05-11')
SELECT selection, report, label, stop_lat, stop_lon, count(*) AS arrivals, avg(delay) AS avg_delay
FROM (SELECT selection, delay, 'overall' AS report FROM selected
      UNION ALL BY NAME
      SELECT selection, delay, 'hour' AS report, hour_label AS label FROM selected
      UNION ALL BY NAME
      SELECT selection, delay, 'route' AS report, route_id AS label FROM selected
      UNION ALL BY NAME
      SELECT selection, delay, 'location' AS report, stop_lat, stop_lon FROM selected)
GROUP BY ALL
