-- An exponential trend through each place's last four weeks.
-- uses: weekly_place_series
WITH lines AS (
    SELECT country_region, province_state, lat, long_, count(*)::INT AS n_days,
           regr_slope(ln(cases_7d), date - DATE '2021-06-30') AS slope,
           regr_intercept(ln(cases_7d), date - DATE '2021-06-30') AS intercept
    FROM weekly_place_series
    WHERE date BETWEEN DATE '2021-06-03' AND DATE '2021-06-30' AND cases_7d > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (slope, intercept), exp(7 * slope) AS weekly_factor,
       exp(intercept) AS fitted_cases_7d, exp(intercept + 7 * slope) AS projected_cases_7d
FROM lines
WHERE n_days >= 14
