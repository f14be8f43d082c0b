-- Exact repeated rows per raw table (whole rows compared, NULLs equal).
WITH g AS (
  SELECT 'raw_transactions' AS table_name, count(*) AS n FROM (SELECT t AS r FROM raw_transactions t) GROUP BY r
  UNION ALL SELECT 'raw_customers', count(*) FROM (SELECT t AS r FROM raw_customers t) GROUP BY r
  UNION ALL SELECT 'raw_products', count(*) FROM (SELECT t AS r FROM raw_products t) GROUP BY r
  UNION ALL SELECT 'raw_stores', count(*) FROM (SELECT t AS r FROM raw_stores t) GROUP BY r
  UNION ALL SELECT 'raw_employees', count(*) FROM (SELECT t AS r FROM raw_employees t) GROUP BY r
  UNION ALL SELECT 'raw_discounts', count(*) FROM (SELECT t AS r FROM raw_discounts t) GROUP BY r
)
SELECT table_name, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows, count_if(n > 1) AS repeated_groups,
  CAST(sum(n) - count(*) AS BIGINT) AS surplus
FROM g GROUP BY table_name
