-- uses: snapshot_transactions, snapshot_stores, snapshot_products, weather_snapshot
-- Daily sales and weather per store and product.
SELECT CAST(t.trn_date AS DATE) AS weather_date, s.str_id AS store_id, s.str_city AS store_city,
  s.str_cntry AS store_country,
  CASE WHEN s.str_emply_num >= 50 THEN 'Large' WHEN s.str_emply_num >= 20 THEN 'Medium' ELSE 'Small' END AS store_tier,
  p.prd_id AS product_id, p.prd_ctgry AS product_category, w.temperature_avg, w.precipitation,
  CAST(SUM(t.trn_line_ttl) AS DECIMAL(20,2)) AS sales_total, CAST(SUM(t.trn_qty) AS BIGINT) AS quantity_total,
  COUNT(DISTINCT t.trn_invc_id) AS transaction_count
FROM snapshot_transactions t
JOIN snapshot_stores s ON t.str_id = s.str_id
JOIN snapshot_products p ON t.trn_prd_id = p.prd_id
LEFT JOIN weather_snapshot w ON w.weather_date = CAST(t.trn_date AS DATE)
  AND w.lat4 = round(s.str_lat, 4) AND w.lon4 = round(s.str_lon, 4)
WHERE t.trn_date IS NOT NULL
GROUP BY ALL
