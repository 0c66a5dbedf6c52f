-- The raw log with its nested fields as plain columns.
SELECT make_timestamp(epoch_us(loaded_at)) AS loaded_at, "timestamp" AS epoch,
       trip.tripId AS trip_id, trip.startTime AS start_time, trip.startDate AS start_date,
       trip.routeId AS route_id, "position".latitude, "position".longitude, "position".bearing,
       "position".speed, vehicle.id AS vehicle_id, vehicle.licensePlate AS license_plate
FROM position_log
