-- The typed zone with month/day/year times accepted as well.
-- uses: typed_clean_rows
WITH parts AS (
    SELECT *, regexp_extract(time_text, '^(\d\d?)/(\d\d?)/(\d{4}|\d\d) ([01]?\d|2[0-3]):([0-5]\d)$',
                             ['month', 'day', 'year', 'hour', 'minute']) AS p
    FROM typed_clean_rows
), slashed AS (
    SELECT * EXCLUDE p,
           try_cast(CASE WHEN len(p.year) = 2 THEN '20' || p.year ELSE nullif(p.year, '0000') END
                    || '-' || p.month || '-' || p.day || ' ' || p.hour || ':' || p.minute || ':00'
                    AS TIMESTAMP) AS slash_time
    FROM parts
)
SELECT * EXCLUDE (time_text, slash_time) REPLACE (coalesce(last_update, slash_time) AS last_update),
       CASE WHEN time_text IS NULL THEN 'missing'
            WHEN slashed.last_update IS NOT NULL THEN 'iso'
            WHEN slash_time IS NOT NULL THEN 'slash'
            ELSE 'bad' END AS time_form
FROM slashed
