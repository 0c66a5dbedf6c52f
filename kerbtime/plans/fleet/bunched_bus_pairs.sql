-- The pairs of buses of one route that drove close together in the same direction.
-- uses: vehicle_fixes
SELECT route_id, a.position_date, a.vehicle_id AS vehicle_a, b.vehicle_id AS vehicle_b,
       count(*) AS contacts,
       min(a.position_timestamp) AS first_contact, max(a.position_timestamp) AS last_contact
FROM vehicle_fixes a JOIN vehicle_fixes b USING (route_id)
WHERE a.speed > 0 AND b.speed > 0 AND a.vehicle_id < b.vehicle_id
  AND a.epoch BETWEEN b.epoch - 30 AND b.epoch + 30
  AND least(abs(a.bearing - b.bearing), 360 - abs(a.bearing - b.bearing)) <= 45
  AND DISTANCE(a.latitude, a.longitude, b.latitude, b.longitude) <= 200
GROUP BY ALL
