-- The recent cases within 50 km of every valid map point.
-- uses: heatmap_distances
SELECT lat, long_, cases, count(*) FILTER (is_other) AS n_neighbours,
       sum(other_cases)::BIGINT AS area_cases, min(metres) FILTER (is_other) AS nearest_metres
FROM heatmap_distances
WHERE metres <= 50000
GROUP BY ALL
