-- The links between interchanges that each route has, has alone, and shares with each other route.
-- uses: trip_visits, stop_clusters
WITH hops AS (
    SELECT trip_id, cluster_id AS source,
           lead(cluster_id) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS target
    FROM trip_visits JOIN stop_clusters USING (stop_id)),
route_links AS (
    SELECT *, count(*) OVER (PARTITION BY source, target) AS routes
    FROM (SELECT DISTINCT route_id, source, target
          FROM hops JOIN trips USING (trip_id)
          WHERE source <> target AND route_id IS NOT NULL)),
pairs AS (
    SELECT a.route_id, b.route_id AS other_route_id, count(*) AS shared
    FROM route_links a JOIN route_links b USING (source, target)
    WHERE a.route_id <> b.route_id
    GROUP BY ALL)
SELECT route_id, other_route_id, links, sole_links, coalesce(shared, 0) AS shared_links,
       shared_links / links AS overlap
FROM (SELECT route_id, count(*) AS links, count(*) FILTER (routes = 1) AS sole_links
      FROM route_links
      GROUP BY route_id)
LEFT JOIN pairs USING (route_id)
