-- Spearman's correlation of daily cases with later deaths, per country and delay.
-- uses: daily_place_series
WITH curves AS (
    SELECT country_region, date, sum(new_cases) AS cases, sum(new_deaths) AS deaths
    FROM daily_place_series GROUP BY ALL
), pairs AS (
    SELECT a.country_region, b.date - a.date AS delay_days, a.cases, b.deaths,
           row_number() OVER (PARTITION BY a.country_region, b.date - a.date ORDER BY a.cases) AS x,
           row_number() OVER (PARTITION BY a.country_region, b.date - a.date ORDER BY b.deaths) AS y
    FROM curves a JOIN curves b ON a.country_region IS NOT DISTINCT FROM b.country_region
     AND b.date BETWEEN a.date AND a.date + 28
), ranked AS (
    SELECT country_region, delay_days,
           avg(x) OVER (PARTITION BY country_region, delay_days, cases) AS case_rank,
           avg(y) OVER (PARTITION BY country_region, delay_days, deaths) AS death_rank
    FROM pairs
), grid AS (
    SELECT country_region, unnest(range(29))::INT AS delay_days
    FROM (SELECT DISTINCT country_region FROM curves)
)
SELECT grid.country_region, grid.delay_days, count(case_rank) AS n_pairs,
       CASE WHEN count(case_rank) >= 30 AND min(case_rank) < max(case_rank)
             AND min(death_rank) < max(death_rank)
            THEN corr(case_rank, death_rank) END AS correlation
FROM grid LEFT JOIN ranked ON grid.delay_days = ranked.delay_days
 AND grid.country_region IS NOT DISTINCT FROM ranked.country_region
GROUP BY ALL
