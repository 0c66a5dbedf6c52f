-- One trustworthy ping per vehicle and second.
-- uses: trustworthy_pings
SELECT * EXCLUDE (is_timely, preference)
FROM trustworthy_pings
QUALIFY row_number() OVER (PARTITION BY vehicle_id, epoch ORDER BY preference) = 1
