-- The size and age of the log after each of six nights; from the second on it keeps two more fields.
-- uses: landed_lines
WITH runs AS (
    SELECT TIMESTAMP '2026-05-13 20:00:00' + to_days(range::INT) AS run_time, range > 0 AS wide
    FROM range(6)),
stored AS (
    SELECT run_time AS loaded_at, epoch, trip_id,
           if(wide, ping ->> '$.occupancyStatus', NULL) AS occupancy,
           if(wide, ping ->> '$.position.odometer', NULL) AS odometer
    FROM runs JOIN landed_lines
      ON modified_at >= run_time - INTERVAL 1450 MINUTE AND modified_at < run_time
    WHERE good AND (NOT wide OR (
        coalesce(json_type(ping, '$.occupancyStatus'), 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(json_type(ping, '$.position.odometer'), 'NULL')
            IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL')))
    UNION ALL
    SELECT TIMESTAMP '1970-01-01', timestamp, trip.tripId, NULL, NULL FROM position_log)
SELECT run_time, count(*) FILTER (loaded_at = run_time) AS appended, count(loaded_at) AS log_rows,
       count(occupancy) AS with_occupancy, count(odometer) AS with_odometer,
       make_timestamp(1000000 * max(epoch) FILTER (
           epoch BETWEEN 0 AND epoch(run_time) AND trip_id IS DISTINCT FROM 'TEST')) AS newest_ping,
       date_diff('second', newest_ping, run_time) AS age_seconds,
       CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn'
            ELSE 'error' END AS status
FROM runs LEFT JOIN stored ON loaded_at <= run_time
GROUP BY run_time
