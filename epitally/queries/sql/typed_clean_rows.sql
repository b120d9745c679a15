-- The clean zone with typed values, and the text of each time.
-- uses: trimmed_clean_rows
SELECT report_year, province_state, country_region,
       CASE WHEN regexp_full_match(last_update,
                                   '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
             AND last_update NOT LIKE '0000%'
            THEN try_cast(last_update AS TIMESTAMP) END AS last_update,
       CASE WHEN regexp_full_match(confirmed, '[+-]?\d+')
            THEN try_cast(confirmed AS INT) END AS confirmed,
       CASE WHEN regexp_full_match(deaths, '[+-]?\d+')
            THEN try_cast(deaths AS INT) END AS deaths,
       CASE WHEN regexp_full_match(lat, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(lat AS DOUBLE))
            THEN try_cast(lat AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(long_, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(long_ AS DOUBLE))
            THEN try_cast(long_ AS DOUBLE) END AS long_,
       CASE WHEN regexp_full_match(incident_rate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(incident_rate AS DOUBLE))
            THEN try_cast(incident_rate AS DOUBLE) END AS incident_rate,
       CASE WHEN regexp_full_match(case_fatality_ratio, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND isfinite(try_cast(case_fatality_ratio AS DOUBLE))
            THEN try_cast(case_fatality_ratio AS DOUBLE) END AS case_fatality_ratio,
       c.last_update AS time_text
FROM trimmed_clean_rows c
