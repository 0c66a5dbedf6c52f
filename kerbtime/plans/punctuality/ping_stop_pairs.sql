-- Every position with every schedule row of its trip, their distance and the planned times.
-- uses: stage_positions, build_schedule
SELECT *, DISTANCE(lat, lon, stop_lat, stop_lon) AS min_distance,
       position_date::TIMESTAMP + to_seconds(arrival_s - if(arrival_s >= 86400, 86400, 0))
           AS planned_arrival_time,
       position_date::TIMESTAMP + to_seconds(departure_s - if(departure_s >= 86400, 86400, 0))
           AS planned_departure_time
FROM (SELECT * EXCLUDE (bearing, speed, vehicle_id, vehicle_license_plate),
             latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
      FROM stage_positions)
JOIN (SELECT trip_id, stop_id, stop_sequence, max_stop_sequence, stop_lat, stop_lon,
             SECONDS(arrival_time) AS arrival_s, SECONDS(departure_time) AS departure_s
      FROM build_schedule) USING (trip_id)
WHERE position_timestamp IS NOT NULL AND IN_RANGE(lat, lon) AND IN_RANGE(stop_lat, stop_lon)
