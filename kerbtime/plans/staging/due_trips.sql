-- The trips that the calendar plans on each day from 3 to 12 May 2026.
SELECT DISTINCT trip_id, route_id, moment::DATE AS service_date
FROM trips
JOIN service_calendar USING (service_id)
JOIN generate_series(TIMESTAMP '2026-05-03', TIMESTAMP '2026-05-12', INTERVAL 1 DAY) span(moment)
    ON strftime(moment, '%Y%m%d') BETWEEN start_date AND end_date
WHERE trip_id IS NOT NULL
  AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(moment)] = 1
