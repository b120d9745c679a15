-- The clean zone with its values trimmed, and the empty ones null.
SELECT report_year,
       nullif(regexp_replace(COLUMNS(* EXCLUDE report_year),
                             '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS "\0"
FROM clean_rows
