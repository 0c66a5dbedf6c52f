-- Each bus's trips, reporting time and distance per day.
-- uses: vehicle_tracks
SELECT vehicle_id, position_date, count(*) AS fixes, count(DISTINCT trip_id) AS trips,
       min(position_timestamp) AS first_seen, max(position_timestamp) AS last_seen,
       sum(if(plausible, gap_seconds, 0))::BIGINT AS reporting_seconds,
       sum(if(plausible, step_m, 0)) / 1000 AS km,
       sum(if(plausible AND trip_id IS NULL, step_m, 0)) / 1000 AS empty_km
FROM (SELECT *, gap_seconds <= 300 AND step_m <= 40 * gap_seconds AS plausible FROM vehicle_tracks)
GROUP BY ALL
