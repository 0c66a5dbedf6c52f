-- The fewest rides from the trunk route to each stop, as a breadth-first search over interchanges.
-- uses: trip_visits, stop_clusters
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT trip_id, stop_sequence, coalesce(cluster_id, stop_id) AS place
    FROM trip_visits LEFT JOIN stop_clusters USING (stop_id)),
hops AS MATERIALIZED (
    SELECT DISTINCT a.place, b.place AS reached
    FROM calls a JOIN calls b ON a.trip_id = b.trip_id AND a.stop_sequence < b.stop_sequence),
found(place, rides) USING KEY (place) AS (
    SELECT DISTINCT place, 0 FROM calls JOIN trips USING (trip_id) WHERE route_id = 'X1'
    UNION ALL
    SELECT DISTINCT reached, rides + 1 FROM found JOIN hops USING (place)
    WHERE reached NOT IN (SELECT place FROM recurring.found))
SELECT stop_id, rides FROM stop_clusters LEFT JOIN found ON place = cluster_id
