-- Each run beside the same bus's run before it, and the length of its chain of lateness.
-- uses: timed_arrivals
WITH runs AS (
    SELECT trip_id, position_date, first(vehicle_id ORDER BY stop_sequence) AS vehicle_id,
           arg_min(delay_seconds, stop_sequence) AS start_delay,
           arg_max(delay_seconds, stop_sequence) AS end_delay,
           arg_min(actual, stop_sequence) AS started, arg_max(actual, stop_sequence) AS ended
    FROM timed_arrivals
    GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id, position_date
                                 ORDER BY started, trip_id) AS n
    FROM runs),
linked AS (
    SELECT r.*, p.trip_id AS previous_trip_id, p.end_delay AS previous_end_delay,
           r.started - p.ended AS turnaround_seconds,
           r.start_delay > 300 AND p.end_delay > 300 AND turnaround_seconds BETWEEN 0 AND 1800
               AS inherited
    FROM numbered r
    LEFT JOIN numbered p
        ON p.vehicle_id = r.vehicle_id AND p.position_date = r.position_date AND p.n = r.n - 1)
SELECT * EXCLUDE (started, ended, n, inherited),
       (n - max(if(inherited, 0, n)) OVER (PARTITION BY vehicle_id, position_date ORDER BY n))::INT
           AS chain_length
FROM linked
