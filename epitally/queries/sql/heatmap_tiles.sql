-- Recent cases per week and map cell at four zooms.
-- uses: recent_point_cases
SELECT zoom, date_trunc('week', date)::DATE AS week_start, floor(lat / side)::INT AS cell_y,
       floor(long_ / side)::INT AS cell_x, sum(cases)::BIGINT AS cases,
       count(DISTINCT (lat, long_)) AS n_points
FROM (SELECT *, unnest([0, 1, 2, 3]) AS zoom, unnest([16e0, 4e0, 1e0, 25e-2]) AS side
      FROM recent_point_cases WHERE is_valid)
GROUP BY ALL
