-- One row per set of copies.
SELECT * EXCLUDE loaded_at, min(loaded_at) AS loaded_at, count(*) AS copies
FROM lake_reports
GROUP BY ALL
