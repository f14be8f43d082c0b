-- uses: sale_times
-- Fiscal month (October is 1), quarter and year (changing in March) of every sale day.
WITH d AS (SELECT DISTINCT CAST(sale_time AS DATE) AS full_date FROM sale_times WHERE sale_time IS NOT NULL)
SELECT full_date, CAST((month(full_date) + 2) % 12 + 1 AS INTEGER) AS fiscal_month,
  CAST(((month(full_date) + 2) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
  CAST(CASE WHEN month(full_date) >= 3 THEN year(full_date) ELSE year(full_date) - 1 END AS INTEGER) AS fiscal_year
FROM d
