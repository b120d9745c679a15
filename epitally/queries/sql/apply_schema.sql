-- The typed zone: bad values are null and their rows stay.
-- uses: typed_clean_rows
SELECT * EXCLUDE time_text FROM typed_clean_rows
