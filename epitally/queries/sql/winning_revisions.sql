-- The latest revision of every place and report date.
SELECT * FROM report_revisions
QUALIFY row_number() OVER (PARTITION BY report_date, country_region, province_state, lat, long_
                           ORDER BY issued_at DESC, revision_id DESC) = 1
