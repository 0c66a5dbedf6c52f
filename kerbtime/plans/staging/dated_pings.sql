-- Flat pings with a valid or null epoch, their local time, and whether they are markers or timely.
-- uses: flatten_positions
SELECT *, make_timestamp(epoch * 1000000) AS position_timestamp,
       timezone('Asia/Kuala_Lumpur', to_timestamp(epoch)) AS local_time,
       local_time::DATE AS position_date,
       trip_id IS NOT DISTINCT FROM 'TEST' AS is_marker,
       NOT is_marker AND position_timestamp <= loaded_at
           AND position_timestamp > loaded_at - INTERVAL 1450 MINUTE AS is_timely
FROM (SELECT * REPLACE (CASE WHEN epoch BETWEEN 0 AND 4000000000 THEN epoch END AS epoch)
      FROM flatten_positions)
