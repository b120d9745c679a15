-- Every valid place with the head and size of its group of renamed and moved pieces.
WITH RECURSIVE places AS (
    SELECT *, row_number() OVER (ORDER BY last_date DESC, country_region NULLS FIRST,
                                          province_state NULLS FIRST, lat, long_) AS id
    FROM (SELECT country_region, province_state, lat, long_, max(report_date) AS last_date
          FROM lake_reports
          WHERE abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0)
          GROUP BY ALL)
), links AS (
    SELECT a.id, b.id AS other_id,
           round(2 * 6371000 * asin(sqrt(least(1,
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat))
                 * pow(sin(radians(b.long_ - a.long_) / 2), 2)))))::INT AS metres
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1
    WHERE (a.lat = b.lat AND a.long_ = b.long_)
       OR (a.country_region IS NOT DISTINCT FROM b.country_region
           AND a.province_state IS NOT DISTINCT FROM b.province_state AND metres <= 2000)
), reached AS (
    SELECT id, other_id FROM links
    UNION
    SELECT a.id, b.other_id FROM reached a JOIN links b ON b.id = a.other_id
), heads AS (
    SELECT id, min(other_id) AS head_id, count(*) AS n_members FROM reached GROUP BY ALL
)
SELECT a.country_region, a.province_state, a.lat, a.long_,
       b.country_region AS head_country_region, b.province_state AS head_province_state,
       b.lat AS head_lat, b.long_ AS head_long, n_members
FROM places a JOIN heads USING (id) JOIN places b ON b.id = head_id
