-- For every place without a valid point, the best-fitting point of a place with the same labels.
WITH places AS (
    SELECT country_region, province_state, lat, long_, count(*) AS n_rows,
           (abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0)) IS TRUE AS is_valid
    FROM lake_reports
    GROUP BY country_region, province_state, lat, long_
)
SELECT a.country_region, a.province_state, a.lat, a.long_, a.n_rows,
       CASE WHEN b.lat = a.long_ AND b.long_ = a.lat THEN 'swapped'
            WHEN b.lat = a.lat THEN 'same_lat'
            WHEN b.long_ = a.long_ THEN 'same_long'
            WHEN b.is_valid THEN 'same_labels' END AS evidence,
       b.lat AS suggested_lat, b.long_ AS suggested_long
FROM places a LEFT JOIN places b ON b.is_valid AND a.country_region = b.country_region
 AND a.province_state IS NOT DISTINCT FROM b.province_state
WHERE NOT a.is_valid
QUALIFY row_number() OVER (
    PARTITION BY a.country_region, a.province_state, a.lat, a.long_
    ORDER BY list_position(['swapped', 'same_lat', 'same_long', 'same_labels'], evidence),
             b.n_rows DESC, b.lat, b.long_) = 1
