-- uses: date_spine, snapshot_stores, star_join
-- Every store on every day of the sale span.
WITH d AS (
  SELECT str_id, CAST(trn_date AS DATE) AS day, sum(trn_line_ttl) AS sales_total, count(*) AS lines FROM star_join GROUP BY ALL
)
SELECT s.str_id, sp.day, CAST(coalesce(d.sales_total, 0) AS DECIMAL(20,2)) AS sales_total,
  CAST(coalesce(d.lines, 0) AS BIGINT) AS lines, coalesce(d.lines, 0) > 0 AS has_sales
FROM snapshot_stores s CROSS JOIN date_spine sp
LEFT JOIN d ON d.str_id = s.str_id AND d.day = sp.day
