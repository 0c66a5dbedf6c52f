-- The trips reported by several buses or under several routes on one day.
-- uses: dated_pings
SELECT trip_id, position_date,
       count(DISTINCT vehicle_id) AS vehicles, count(DISTINCT route_id) AS routes,
       count(DISTINCT epoch) FILTER (at_once > 1) AS clashing_seconds,
       min(vehicle_id) AS first_vehicle, max(vehicle_id) AS last_vehicle
FROM (SELECT *, count(DISTINCT vehicle_id) OVER (PARTITION BY trip_id, epoch) AS at_once
      FROM dated_pings
      WHERE epoch IS NOT NULL AND trip_id <> 'TEST')
GROUP BY trip_id, position_date
HAVING vehicles > 1 OR routes > 1
