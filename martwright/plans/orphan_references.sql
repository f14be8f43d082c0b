-- uses: snapshot_transactions, snapshot_stores, snapshot_products, snapshot_customers, snapshot_employees
-- Lines with missing or unknown references.
WITH r AS (
  SELECT 'store' AS reference, t.str_id AS id, t.str_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snapshot_stores s WHERE s.str_id = t.str_id) AS unknown FROM snapshot_transactions t
  UNION ALL
  SELECT 'product', t.trn_prd_id, t.trn_prd_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snapshot_products p WHERE p.prd_id = t.trn_prd_id) FROM snapshot_transactions t
  UNION ALL
  SELECT 'customer', t.cstmr_id, t.cstmr_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snapshot_customers c WHERE c.cstmr_id = t.cstmr_id) FROM snapshot_transactions t
  UNION ALL
  SELECT 'employee', t.emply_id, t.emply_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snapshot_employees e WHERE e.emply_id = t.emply_id) FROM snapshot_transactions t
)
SELECT reference, count(*) AS lines, count_if(id IS NULL) AS null_refs, count_if(unknown) AS unknown_refs,
  count(DISTINCT CASE WHEN unknown THEN id END) AS unknown_ids
FROM r GROUP BY reference
