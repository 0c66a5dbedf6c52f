-- The stays of buses within 40 m of each intermediate stop.
-- uses: vehicle_fixes, trip_visits
WITH pairs AS (
    SELECT vehicle_id, trip_id, position_date, stop_id, epoch,
           DISTANCE(latitude, longitude, stop_lat, stop_lon) <= 40 AS there
    FROM vehicle_fixes
    JOIN (SELECT DISTINCT trip_id, stop_id, stop_lat, stop_lon FROM trip_visits
          WHERE visit_no > 1 AND NOT is_last AND stop_lat IS NOT NULL) USING (trip_id)),
linked AS (
    SELECT *, lag(there) OVER duty AND epoch - lag(epoch) OVER duty <= 120 AS continues
    FROM pairs
    WINDOW duty AS (PARTITION BY vehicle_id, trip_id, position_date, stop_id ORDER BY epoch)),
stays AS (
    SELECT stop_id, max(epoch) - began AS dwell
    FROM (SELECT *, max(if(continues, NULL, epoch)) OVER (
                        PARTITION BY vehicle_id, trip_id, position_date, stop_id
                        ORDER BY epoch) AS began
          FROM linked
          WHERE there)
    GROUP BY vehicle_id, trip_id, position_date, stop_id, began)
SELECT stop_id, count(*) AS stays, count(*) FILTER (dwell >= 60) AS long_stays,
       avg(dwell) AS avg_dwell_seconds, max(dwell) AS max_dwell_seconds
FROM stays
GROUP BY stop_id
