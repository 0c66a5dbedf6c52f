-- Departure from the first stop and arrival at the last, per service day.
-- uses: service_day_pings, trip_visits
WITH marked AS (
    SELECT p.*, f.departure_s AS start_s, l.arrival_s AS end_s,
           f.stop_lat IS NOT NULL AND DISTANCE(lat, lon, f.stop_lat, f.stop_lon) <= 100 AS at_first,
           l.stop_lat IS NOT NULL AND DISTANCE(lat, lon, l.stop_lat, l.stop_lon) <= 100 AS at_last
    FROM service_day_pings p
    JOIN trip_visits f ON f.trip_id = p.trip_id AND f.visit_no = 1
    JOIN trip_visits l ON l.trip_id = p.trip_id AND l.is_last),
departures AS (
    SELECT trip_id, service_date, start_s, end_s, min(actual_arrival_time) AS departed_at
    FROM (SELECT * FROM marked
          QUALIFY at_first AND NOT lead(at_first) OVER (PARTITION BY trip_id, service_date
                                                        ORDER BY position_timestamp))
    GROUP BY ALL),
ended AS (
    SELECT *, (SELECT min(actual_arrival_time) FROM marked m
               WHERE m.trip_id = d.trip_id AND m.service_date = d.service_date AND at_last
                 AND actual_arrival_time > departed_at
                 AND date_diff('second', departed_at, actual_arrival_time)
                     >= (d.end_s - d.start_s) / 2) AS ended_at
    FROM departures d)
SELECT trip_id, service_date, departed_at, ended_at,
       date_diff('second', service_date::TIMESTAMP, departed_at) - start_s AS start_delay_seconds,
       date_diff('second', service_date::TIMESTAMP, ended_at) - end_s AS end_delay_seconds
FROM ended
