-- The recent cases of every lasting identity; a new point goes on from the count of an ended one.
-- uses: stitch_places, observations
WITH headed AS (
    SELECT o.*,
           CASE WHEN s.lat IS NULL
                THEN {country: o.country_region, province: own_province, lat: o.lat, long_: o.long_}
                ELSE {country: head_country_region, province: head_province_state,
                      lat: head_lat, long_: head_long} END AS head
    FROM observations o LEFT JOIN stitch_places s ON o.lat = s.lat AND o.long_ = s.long_
     AND o.country_region IS NOT DISTINCT FROM s.country_region
     AND o.own_province IS NOT DISTINCT FROM s.province_state
), numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY head) AS identity_id,
           dense_rank() OVER (ORDER BY head, lat, long_) AS series_id
    FROM headed
), series AS (
    SELECT identity_id, series_id, lat, long_, arg_max(confirmed, seq) AS closing,
           min(report_date) AS first_date, max(report_date) AS last_date
    FROM numbered
    GROUP BY ALL
), predecessors AS (
    SELECT a.series_id, b.closing AS inherited
    FROM series a JOIN series b ON a.identity_id = b.identity_id AND b.last_date < a.first_date
    QUALIFY row_number() OVER (
        PARTITION BY a.series_id
        ORDER BY b.last_date DESC,
                 round(2 * 6371000 * asin(sqrt(least(1,
                     pow(sin(radians(b.lat - a.lat) / 2), 2)
                     + cos(radians(a.lat)) * cos(radians(b.lat))
                       * pow(sin(radians(b.long_ - a.long_) / 2), 2))))),
                 b.lat, b.long_) = 1
), differenced AS (
    SELECT *, try_cast(confirmed::BIGINT - lag(confirmed, 1, coalesce(inherited, 0))
                       OVER (PARTITION BY series_id ORDER BY seq) AS INT) AS diff
    FROM numbered LEFT JOIN predecessors USING (series_id)
)
SELECT head.country AS head_country_region, head.province AS head_province_state,
       head.lat AS head_lat, head.long_ AS head_long, sum(diff)::BIGINT AS monthly_cases
FROM differenced
WHERE diff > 0 AND last_update >= DATE '2021-07-01' - 180
GROUP BY ALL
