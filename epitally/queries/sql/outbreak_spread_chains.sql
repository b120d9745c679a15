-- Every point with the nearest one hit earlier, and the origin of that chain.
WITH RECURSIVE onsets AS (
    SELECT lat, long_, min(report_date) AS onset
    FROM lake_reports
    WHERE abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0) AND confirmed >= 100
    GROUP BY ALL
), parents AS (
    SELECT a.lat, a.long_, b.lat AS parent_lat, b.long_ AS parent_long,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin(radians(b.long_ - a.long_) / 2), 2)))))::INT AS metres
    FROM onsets a JOIN onsets b ON b.lat BETWEEN a.lat - 2 AND a.lat + 2
    WHERE b.onset < a.onset AND metres <= 200000
    QUALIFY row_number() OVER (PARTITION BY a.lat, a.long_ ORDER BY metres, b.lat, b.long_) = 1
), linked AS (
    SELECT * EXCLUDE metres FROM onsets LEFT JOIN parents USING (lat, long_)
), chains AS (
    SELECT *, lat AS origin_lat, long_ AS origin_long, 0 AS depth
    FROM linked WHERE parent_lat IS NULL
    UNION ALL
    SELECT a.*, origin_lat, origin_long, depth + 1
    FROM linked a JOIN chains b ON a.parent_lat = b.lat AND a.parent_long = b.long_
)
SELECT * FROM chains
