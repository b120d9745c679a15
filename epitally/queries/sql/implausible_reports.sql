-- One row per lake row and rule that it breaks.
SELECT unnest(list_filter([
           CASE WHEN country_region IS NULL THEN 'no_country' END,
           CASE WHEN confirmed < 0 OR deaths < 0 THEN 'negative_count' END,
           CASE WHEN deaths > confirmed THEN 'deaths_exceed_cases' END,
           CASE WHEN coalesce(lat, long_) IS NOT NULL
                 AND (abs(lat) <= 90 AND abs(long_) <= 180 AND (lat <> 0 OR long_ <> 0)) IS NOT TRUE
                THEN 'bad_point' END,
           CASE WHEN last_update::DATE NOT BETWEEN DATE '2020-01-22' AND report_date + 1
                THEN 'bad_time' END,
           CASE WHEN confirmed > 0 AND isfinite(case_fatality_ratio)
                 AND abs(case_fatality_ratio - 1e2 * deaths / confirmed) > 1e-2
                THEN 'ratio_mismatch' END
       ], lambda name: name IS NOT NULL)) AS rule,
       * EXCLUDE loaded_at
FROM lake_reports
