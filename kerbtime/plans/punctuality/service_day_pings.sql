-- Located positions with the day whose planned start of the trip lies nearest.
-- uses: located_positions, trip_visits
SELECT p.*, (actual_arrival_time + to_seconds(43200 - arrival_s))::DATE AS service_date
FROM located_positions p JOIN trip_visits USING (trip_id)
WHERE visit_no = 1
