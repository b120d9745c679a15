-- Hot points with the peak and size of the region that they belong to.
-- uses: heatmap_distances
WITH RECURSIVE links AS (
    SELECT * FROM heatmap_distances WHERE metres <= 25000 AND cases >= 2000 AND other_cases >= 2000
), reached AS (
    SELECT lat, long_, cases, other_lat, other_long, other_cases FROM links
    UNION
    SELECT a.lat, a.long_, a.cases, b.other_lat, b.other_long, b.other_cases
    FROM reached a JOIN links b ON b.lat = a.other_lat AND b.long_ = a.other_long
)
SELECT lat, long_, cases,
       first(other_lat ORDER BY other_cases DESC, other_lat, other_long) AS peak_lat,
       first(other_long ORDER BY other_cases DESC, other_lat, other_long) AS peak_long,
       count(*) AS n_points, sum(other_cases)::BIGINT AS cluster_cases
FROM reached
GROUP BY ALL
