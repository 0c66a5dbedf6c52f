-- The due trips that were and were not reported, per route and day.
-- uses: due_trips, dated_pings
SELECT route_id, service_date, count(*) AS due, count(s.trip_id) AS seen, due - seen AS missed
FROM due_trips d
LEFT JOIN (SELECT DISTINCT trip_id, coalesce(start_date, strftime(position_date, '%Y%m%d')) AS named
           FROM dated_pings) s
    ON s.trip_id = d.trip_id AND s.named = strftime(service_date, '%Y%m%d')
GROUP BY route_id, service_date
