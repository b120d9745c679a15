-- The heat map without points that are out of range or at 0, 0.
-- uses: recent_point_cases
SELECT lat, long_, sum(cases)::BIGINT AS cases FROM recent_point_cases WHERE is_valid GROUP BY ALL
