-- uses: star_join
-- Sales per month, store tier and product category.
SELECT CAST(date_trunc('month', trn_date) AS DATE) AS sale_month,
  CASE WHEN str_emply_num >= 50 THEN 'Large' WHEN str_emply_num >= 20 THEN 'Medium' ELSE 'Small' END AS store_tier,
  prd_ctgry AS product_category, CAST(sum(trn_line_ttl) AS DECIMAL(20,2)) AS sales_total,
  CAST(sum(trn_qty) AS BIGINT) AS quantity_total, count(DISTINCT trn_invc_id) AS transaction_count, count(*) AS line_count
FROM star_join GROUP BY ALL
