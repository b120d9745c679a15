-- All source columns of the 2021 deliveries that have the usual header.
-- uses: split_lines
SELECT report_date, f[1] AS area_code, f[2] AS district, f[3] AS province_state,
       f[4] AS country_region, f[5] AS last_update, f[6] AS lat, f[7] AS long_, f[8] AS confirmed,
       f[9] AS deaths, f[10] AS recovered, f[11] AS remark, f[12] AS incident_rate,
       f[13] AS case_fatality_ratio
FROM (SELECT *, [nullif(field, '') FOR field IN fields] AS f FROM split_lines)
WHERE year(report_date) = 2021
  AND header_text = 'Area_Code,District,Province_State,Country_Region,Last_Update,Lat,Long_,'
                    || 'Confirmed,Deaths,Recovered,Remark,Incident_Rate,Case_Fatality_Ratio'
