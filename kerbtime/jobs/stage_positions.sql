-- One typed, localised ping per instant and trip.
-- uses: typed_pings
SELECT * EXCLUDE (loaded_at, preference)
FROM typed_pings
QUALIFY row_number() OVER (PARTITION BY position_timestamp, trip_id ORDER BY preference) = 1
