-- Each position as staged from the last of three batches that holds its key.
-- uses: typed_pings
SELECT * EXCLUDE (loaded_at, preference),
       CASE WHEN loaded_at < TIMESTAMP '2026-05-08' THEN 1
            WHEN loaded_at < TIMESTAMP '2026-05-11' THEN 2 ELSE 3 END AS batch_no
FROM typed_pings
QUALIFY row_number() OVER (PARTITION BY position_timestamp, trip_id
                           ORDER BY batch_no DESC, preference) = 1
