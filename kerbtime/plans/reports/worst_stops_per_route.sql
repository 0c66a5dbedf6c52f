-- The three stops of each route with the longest mean delay.
-- uses: stop_arrivals, stop_directory
SELECT route_id,
       (row_number() OVER (PARTITION BY route_id ORDER BY avg_delay_seconds DESC, stop_id))::INT
           AS stop_rank,
       stop_id, stop_name, arrivals, avg_delay_seconds
FROM (SELECT route_id, stop_id, count(*) AS arrivals,
             sum(delay_seconds) / count(*) AS avg_delay_seconds
      FROM stop_arrivals
      WHERE route_id IS NOT NULL
      GROUP BY ALL
      HAVING count(*) >= 5)
LEFT JOIN stop_directory USING (stop_id)
QUALIFY stop_rank <= 3
