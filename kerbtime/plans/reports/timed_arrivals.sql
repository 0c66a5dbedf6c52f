-- Arrivals with their planned and actual times in seconds.
-- uses: stop_arrivals
SELECT *, epoch(planned_arrival_time)::BIGINT AS planned,
       epoch(actual_arrival_time)::BIGINT AS actual
FROM stop_arrivals
