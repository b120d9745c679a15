-- Split lines with their fields trimmed, and the empty ones null.
-- uses: split_lines
SELECT *,
       [nullif(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') FOR f IN fields]
           AS texts
FROM split_lines
