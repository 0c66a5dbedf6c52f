-- The series of timely fixes of one spot and trip that last five minutes or more.
-- uses: trustworthy_pings
WITH fixes AS (
    SELECT * FROM trustworthy_pings
    WHERE is_timely
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, epoch ORDER BY preference) = 1),
linked AS (
    SELECT *, latitude = lag(latitude) OVER track AND longitude = lag(longitude) OVER track
              AND trip_id = lag(trip_id) OVER track AND epoch - lag(epoch) OVER track <= 120
              AS continues
    FROM fixes
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY epoch))
SELECT vehicle_id, min(position_timestamp) AS started_at, max(position_timestamp) AS ended_at,
       trip_id, latitude, longitude, count(*) AS fixes
FROM (SELECT *,
             max(if(continues, NULL, epoch)) OVER (PARTITION BY vehicle_id ORDER BY epoch) AS began
      FROM linked)
GROUP BY vehicle_id, began, trip_id, latitude, longitude
HAVING max(epoch) - began >= 300
