-- The mart with each row's delay in minute boundaries and its planned hour.
-- uses: punctuality_mart
SELECT *, date_diff('minute', planned_arrival_time, actual_arrival_time) AS delay,
       hour(planned_arrival_time)::INT AS planned_hour,
       strftime(planned_arrival_time, '%I %p') AS hour_label
FROM punctuality_mart
