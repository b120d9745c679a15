-- The uniform text columns of every delivery that fits its layout, superseded ones too.
-- uses: trimmed_lines
SELECT file_id, report_date, is_current, line_id, line_text,
       len(fields) <> len(header) AS is_misshapen,
       texts[list_position(header, 'District')] AS district,
       texts[list_position(header, layout[1])] AS province_state,
       texts[list_position(header, layout[2])] AS country_region,
       texts[list_position(header, layout[3])] AS last_update,
       texts[list_position(header, layout[4])] AS confirmed,
       texts[list_position(header, layout[5])] AS deaths,
       texts[list_position(header, layout[6])] AS lat,
       texts[list_position(header, layout[7])] AS long_,
       texts[list_position(header, layout[8])] AS incident_rate,
       texts[list_position(header, layout[9])] AS case_fatality_ratio
FROM trimmed_lines
WHERE n_missing_columns = 0
