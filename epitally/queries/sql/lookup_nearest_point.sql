-- The valid map point nearest to every viewer, within 100 km.
-- uses: valid_heatmap
WITH viewers AS (
    SELECT * FROM dashboard_lookups
    WHERE abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0)
), matches AS (
    SELECT lookup_id, b.lat AS point_lat, b.long_ AS point_long,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin(radians(b.long_ - a.long_) / 2), 2)))))::INT AS metres,
           cases
    FROM viewers a JOIN valid_heatmap b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
    WHERE metres <= 100000
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY metres, b.lat, b.long_) = 1
)
SELECT lookup_id, point_lat, point_long, metres, cases
FROM dashboard_lookups LEFT JOIN matches USING (lookup_id)
