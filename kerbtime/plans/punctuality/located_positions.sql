-- The positions with a trip, a time and a usable place.
-- uses: stage_positions
SELECT trip_id, position_date, position_timestamp, actual_arrival_time,
       latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
FROM stage_positions
WHERE trip_id IS NOT NULL AND position_timestamp IS NOT NULL AND USABLE(latitude, longitude)
