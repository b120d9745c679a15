-- A verdict on every file, with the shape of its lines.
-- uses: deliveries, split_lines
WITH all_lines AS (
    SELECT file_id, count(*) AS n FROM report_lines GROUP BY ALL
), filled AS (
    SELECT file_id, count(*) AS n, count(DISTINCT line_text) AS n_texts,
           count(*) FILTER (len(fields) < len(header)) AS n_short,
           count(*) FILTER (len(fields) > len(header)) AS n_long
    FROM split_lines GROUP BY ALL
)
SELECT file_id, report_date,
       CASE WHEN report_date IS NULL THEN 'not_report'
            WHEN NOT is_current THEN 'superseded'
            WHEN n_missing_columns > 0 THEN 'rejected'
            WHEN filled.n IS NULL THEN 'empty'
            ELSE 'ok' END AS status,
       n_missing_columns,
       coalesce(all_lines.n, 0) AS n_lines,
       coalesce(all_lines.n, 0) - coalesce(filled.n, 0) AS n_blank,
       coalesce(n_short, 0) AS n_short,
       coalesce(n_long, 0) AS n_long,
       coalesce(filled.n - n_texts, 0) AS n_repeated
FROM deliveries LEFT JOIN all_lines USING (file_id) LEFT JOIN filled USING (file_id)
