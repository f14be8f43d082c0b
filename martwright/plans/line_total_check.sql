-- uses: snapshot_transactions
-- Lines whose total differs from quantity times price less discount.
WITH e AS (
  SELECT trn_invc_id, trn_line, trn_line_ttl,
    CAST(round(CAST(trn_qty AS DECIMAL(10,0)) * trn_unit_prc * (1 - trn_dscnt), 2) AS DECIMAL(20,2)) AS expected
  FROM snapshot_transactions
)
SELECT *, CASE WHEN expected IS NULL OR trn_line_ttl IS NULL THEN 'missing' ELSE 'mismatch' END AS reason
FROM e WHERE expected IS NULL OR trn_line_ttl IS NULL OR abs(trn_line_ttl - expected) > 0.01
