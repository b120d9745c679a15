-- New cases and deaths of every timed report, place by place.
SELECT country_region, province_state, lat, long_, row_number() OVER place AS seq,
       report_date, last_update, confirmed, deaths,
       confirmed::BIGINT - lag(confirmed) OVER place AS new_cases,
       deaths::BIGINT - lag(deaths) OVER place AS new_deaths,
       (last_update::DATE - lag(last_update::DATE) OVER place)::INT AS gap_days
FROM lake_reports
WHERE last_update IS NOT NULL
WINDOW place AS (PARTITION BY country_region, province_state, lat, long_
                 ORDER BY last_update, report_date, confirmed NULLS FIRST, deaths NULLS FIRST)
