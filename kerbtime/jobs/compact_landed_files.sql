-- Every poll file with its local date, and the size and digest of its content.
SELECT object_name, city_id,
       (make_timestamp(epoch_us(polled_at)) + INTERVAL 8 HOUR)::DATE AS poll_date,
       make_timestamp(epoch_us(polled_at)) AS polled_at,
       make_timestamp(epoch_us(modified_at)) AS modified_at,
       strlen(content) AS bytes, sha256(content) AS digest
FROM landed_files
WHERE starts_with(object_name, 'realtime_poll_json/')
