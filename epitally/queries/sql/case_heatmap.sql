-- The recent cases at every map point.
-- uses: recent_point_cases
SELECT lat, long_, sum(cases)::BIGINT AS cases FROM recent_point_cases GROUP BY ALL
