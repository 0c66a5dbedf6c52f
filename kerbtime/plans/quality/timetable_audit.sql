-- The number of stop times that break each rule, per feed.
-- uses: stop_directory
WITH timed AS (
    SELECT *, SECONDS(arrival_time) AS arrival_s, SECONDS(departure_time) AS departure_s
    FROM (SELECT *, 'main' AS feed FROM stop_times
          UNION ALL SELECT *, 'feeder' FROM stop_times_feeder)),
judged AS (
    SELECT feed,
           trip_id IS NULL OR stop_id IS NULL OR stop_sequence IS NULL AS missing_key,
           (SELECT count(*) > 1 FROM timed o WHERE o.feed = t.feed AND o.trip_id = t.trip_id
               AND o.stop_sequence = t.stop_sequence) AS repeated_key,
           arrival_time IS NULL AS untimed,
           (arrival_time IS NOT NULL AND arrival_s IS NULL)
               OR (departure_time IS NOT NULL AND departure_s IS NULL) AS bad_time,
           departure_s < arrival_s AS leaves_early,
           EXISTS (SELECT 1 FROM timed o WHERE o.feed = t.feed AND o.trip_id = t.trip_id
               AND o.stop_sequence < t.stop_sequence AND o.arrival_s > t.arrival_s)
               AS runs_backward,
           stop_id IS NOT NULL AND places IS NULL AS unknown_stop,
           places = 0 AS unplaced_stop,
           trip_id IS NOT NULL
               AND NOT EXISTS (SELECT 1 FROM trips WHERE trips.trip_id = t.trip_id) AS unknown_trip
    FROM timed t LEFT JOIN stop_directory USING (stop_id)),
counted AS (
    SELECT feeds.feed, count(judged.feed) AS checked,
           count(nullif(COLUMNS(judged.* EXCLUDE (feed)), false))
    FROM (VALUES ('main'), ('feeder')) feeds(feed) LEFT JOIN judged ON judged.feed = feeds.feed
    GROUP BY feeds.feed)
SELECT feed, "rule", checked, violations
FROM counted UNPIVOT (violations FOR "rule" IN (COLUMNS(* EXCLUDE (feed, checked))))
