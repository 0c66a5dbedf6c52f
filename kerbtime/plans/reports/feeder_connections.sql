-- How often a feeder arrival's first planned connection was made.
-- uses: timed_arrivals
WITH feeders AS (SELECT * FROM timed_arrivals SEMI JOIN stop_times_feeder USING (trip_id)),
mains AS (SELECT * FROM timed_arrivals ANTI JOIN stop_times_feeder USING (trip_id)),
chosen AS (
    SELECT f.route_id AS feeder_route_id, m.route_id AS main_route_id, m.actual - f.actual AS margin
    FROM feeders f JOIN mains m USING (position_date)
    WHERE m.planned BETWEEN f.planned + 120 AND f.planned + 1200
      AND DISTANCE(f.stop_lat, f.stop_lon, m.stop_lat, m.stop_lon) <= 200
    QUALIFY row_number() OVER (PARTITION BY f.trip_id, position_date, f.stop_sequence
                               ORDER BY m.planned, m.trip_id, m.stop_sequence) = 1)
SELECT feeder_route_id, main_route_id, count(*) AS connections,
       count(*) FILTER (margin >= 120) AS made, made / connections AS made_share
FROM chosen
GROUP BY feeder_route_id, main_route_id
