-- The ten routes with the longest mean delay.
-- uses: delay_by_route
SELECT (row_number() OVER (ORDER BY avg_delay DESC, route_id))::INT AS delay_rank, *
FROM delay_by_route
QUALIFY delay_rank <= 10
