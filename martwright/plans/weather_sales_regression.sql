-- uses: store_days
-- Least-squares fit of daily store sales on temperature and precipitation per tier.
WITH o AS (
  SELECT store_tier, CAST(sales AS DOUBLE) AS y, temperature_avg AS x1, precipitation AS x2
  FROM store_days WHERE temperature_avg IS NOT NULL AND precipitation IS NOT NULL
), m AS (
  SELECT store_tier, count(*) AS n, var_pop(x1) AS s11, var_pop(x2) AS s22, covar_pop(x1, x2) AS s12,
    covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y, var_pop(y) AS syy, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my
  FROM o GROUP BY store_tier
), b AS (
  SELECT *, s11 * s22 - s12 * s12 AS det, n >= 3 AND s11 * s22 > 0 AND abs(s11 * s22 - s12 * s12) > 1e-12 * s11 * s22 AS ok FROM m
), f AS (
  SELECT *, CASE WHEN ok THEN (s22 * s1y - s12 * s2y) / det END AS b_temp,
    CASE WHEN ok THEN (s11 * s2y - s12 * s1y) / det END AS b_precip FROM b
)
SELECT store_tier, n, my - b_temp * m1 - b_precip * m2 AS intercept, b_temp, b_precip,
  CASE WHEN ok AND syy > 0 THEN 1 - (syy - b_temp * s1y - b_precip * s2y) / syy END AS r2
FROM f
