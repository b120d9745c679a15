-- The distances between valid map points that are less than a degree of latitude apart.
-- uses: valid_heatmap
SELECT a.*, b.lat AS other_lat, b.long_ AS other_long, b.cases AS other_cases,
       (a.lat, a.long_) <> (b.lat, b.long_) AS is_other,
       round(2 * 6371000 * asin(sqrt(least(1,
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat))
             * pow(sin(radians(b.long_ - a.long_) / 2), 2)))))::INT AS metres
FROM valid_heatmap a JOIN valid_heatmap b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
