-- uses: snapshot_transactions, snapshot_products
-- Returned lines, quantity and value per category and month.
WITH l AS (
  SELECT p.prd_ctgry AS product_category, CAST(date_trunc('month', t.trn_date) AS DATE) AS sale_month,
    lower(trim(t.trn_type, ' ')) = 'return' AS is_return, t.trn_qty, t.trn_line_ttl
  FROM snapshot_transactions t JOIN snapshot_products p ON t.trn_prd_id = p.prd_id WHERE t.trn_date IS NOT NULL
)
SELECT product_category, sale_month, count(*) AS lines, count_if(is_return) AS return_lines,
  CAST(coalesce(sum(CASE WHEN is_return THEN abs(trn_qty) END), 0) AS BIGINT) AS returned_qty,
  CAST(coalesce(sum(CASE WHEN is_return THEN abs(trn_line_ttl) END), 0) AS DECIMAL(20,2)) AS returned_value,
  count_if(is_return) / count(*) AS return_share
FROM l GROUP BY ALL
