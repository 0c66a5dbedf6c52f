-- Each bus's newest fix.
-- uses: vehicle_fixes
SELECT * EXCLUDE (position_date, epoch, local_time)
FROM vehicle_fixes
QUALIFY epoch = max(epoch) OVER (PARTITION BY vehicle_id)
