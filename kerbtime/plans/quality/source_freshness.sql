-- The age of the newest real ping at three instants.
-- uses: dated_pings
SELECT *, date_diff('second', newest_ping, as_of) AS age_seconds,
       CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 172800 THEN 'warn'
            ELSE 'error' END AS status
FROM (SELECT as_of, (SELECT max(position_timestamp) FROM dated_pings
                     WHERE NOT is_marker AND position_timestamp <= as_of) AS newest_ping
      FROM generate_series(TIMESTAMP '2026-05-13 06:00:00', TIMESTAMP '2026-05-15 06:00:00',
                           INTERVAL 1 DAY) checks(as_of))
