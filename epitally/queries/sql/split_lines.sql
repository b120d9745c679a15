-- The non-blank lines of all files, with their unquoted fields.
-- uses: deliveries
SELECT *,
       [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM report_lines JOIN deliveries USING (file_id)
WHERE regexp_matches(line_text, '[^\x00-\x20]')
