-- The runs with three or more stops, the terminus included, before or after all that they served.
-- uses: overnight_arrivals, service_day_pings, trip_visits
WITH placed AS (FROM trip_visits WHERE stop_lat IS NOT NULL),
under_way AS (
    SELECT trip_id, service_date,
           min(actual_arrival_time) AS began, max(actual_arrival_time) AS ended
    FROM overnight_arrivals
    GROUP BY ALL),
served_stops AS (
    SELECT trip_id, service_date, stop_sequence FROM overnight_arrivals
    UNION
    SELECT trip_id, service_date, stop_sequence
    FROM service_day_pings JOIN under_way USING (trip_id, service_date) JOIN placed USING (trip_id)
    WHERE DISTANCE(lat, lon, stop_lat, stop_lon) <= 150
      AND (visit_no = 1 AND actual_arrival_time <= began
           OR is_last AND actual_arrival_time >= ended))
SELECT * EXCLUDE (sequences), len(sequences) AS planned,
       len([s FOR s IN sequences IF s < first_served]) AS missed_at_start,
       len([s FOR s IN sequences IF s > last_served]) AS missed_at_end
FROM (SELECT trip_id, service_date, count(*) AS served,
             min(stop_sequence) AS first_served, max(stop_sequence) AS last_served
      FROM served_stops
      GROUP BY ALL)
JOIN (SELECT trip_id, list(stop_sequence) AS sequences FROM placed GROUP BY trip_id) USING (trip_id)
WHERE missed_at_start >= 3 OR missed_at_end >= 3
