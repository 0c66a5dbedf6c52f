-- The chains of clearly late locations at most 600 m apart.
-- uses: delay_heatmap, average_delay
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY stop_lat, stop_lon) AS id
    FROM delay_heatmap
    WHERE arrivals >= 5 AND avg_delay > (SELECT avg_delay + 1 FROM average_delay)),
links AS MATERIALIZED (
    SELECT a.id, b.id AS neighbour
    FROM hot a JOIN hot b ON DISTANCE(a.stop_lat, a.stop_lon, b.stop_lat, b.stop_lon) <= 600),
reach(origin, id) AS (
    SELECT id, id FROM hot UNION SELECT origin, neighbour FROM reach JOIN links USING (id))
SELECT arg_min(stop_lat, id) AS anchor_lat, arg_min(stop_lon, id) AS anchor_lon,
       count(*) AS locations, sum(arrivals)::BIGINT AS arrivals,
       sum(total_delay)::BIGINT AS total_delay, sum(total_delay) / sum(arrivals) AS avg_delay
FROM hot JOIN (SELECT id, min(origin) AS spot FROM reach GROUP BY id) USING (id)
GROUP BY spot
