-- The stops joined by chains of links of at most 100 m.
-- uses: stop_directory
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.stop_id, b.stop_id AS neighbour
    FROM stop_directory a
    JOIN stop_directory b ON DISTANCE(a.stop_lat, a.stop_lon, b.stop_lat, b.stop_lon) <= 100
    WHERE a.stop_lat IS NOT NULL AND b.stop_lat IS NOT NULL),
reach(origin, stop_id) AS (
    SELECT stop_id, stop_id FROM stop_directory
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (stop_id))
SELECT stop_id, cluster_id, count(*) OVER members AS cluster_size,
       bool_or(in_main) OVER members AND bool_or(in_feeder) OVER members AS both_feeds
FROM (SELECT stop_id, min(origin) AS cluster_id FROM reach GROUP BY stop_id)
JOIN stop_directory USING (stop_id)
WINDOW members AS (PARTITION BY cluster_id)
