-- The median place of the halts at each stop, against its published place.
-- uses: vehicle_fixes, trip_visits
WITH assigned AS (
    SELECT *, DISTANCE(latitude, longitude, stop_lat, stop_lon) AS metres
    FROM vehicle_fixes JOIN trip_visits USING (trip_id)
    WHERE speed = 0 AND stop_lat IS NOT NULL AND metres <= 150
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, epoch ORDER BY metres, stop_id) = 1)
SELECT stop_id, halts, observed_lat, observed_lon,
       DISTANCE(observed_lat, observed_lon, stop_lat, stop_lon) AS offset_m,
       offset_m > 40 AS misplaced
FROM (SELECT stop_id, stop_lat, stop_lon, count(*) AS halts,
             list_sort(list(latitude))[(count(*) + 1) // 2] AS observed_lat,
             list_sort(list(longitude))[(count(*) + 1) // 2] AS observed_lon
      FROM assigned
      GROUP BY stop_id, stop_lat, stop_lon)
WHERE halts >= 5
