-- One record per stop id.
WITH listed AS (
    SELECT stop_id, stop_name, main,
           CASE WHEN USABLE(stop_lat, stop_lon) THEN stop_lat END AS stop_lat,
           CASE WHEN USABLE(stop_lat, stop_lon) THEN stop_lon END AS stop_lon
    FROM (SELECT *, true AS main FROM stops UNION ALL SELECT *, false FROM stops_feeder)
    WHERE stop_id IS NOT NULL)
SELECT stop_id, stop_name, stop_lat, stop_lon,
       bool_or(main) OVER stop AS in_main, bool_or(NOT main) OVER stop AS in_feeder,
       count(DISTINCT stop_lat || ',' || stop_lon) OVER stop AS places
FROM listed
WINDOW stop AS (PARTITION BY stop_id)
QUALIFY row_number() OVER (stop ORDER BY stop_lat IS NULL, NOT main, stop_lat, stop_lon,
                                         stop_name) = 1
