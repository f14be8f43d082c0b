-- uses: stamped_transactions, snapshot_transactions
-- Invoice lines sent in more than one version.
WITH v AS (
  SELECT trn_invc_id, trn_line, count(DISTINCT (trn_invc_id, trn_line, cstmr_id, trn_prd_id, trn_size, trn_clr, trn_unit_prc,
      trn_qty, trn_date, trn_dscnt, trn_line_ttl, str_id, emply_id, trn_crncy, trn_crncy_sbl, trn_sku, trn_type,
      trn_pymnt_mthd, trn_invc_ttl)) AS versions,
    count(DISTINCT batch_time) AS batches, min(batch_time) AS first_batch_time, max(batch_time) AS last_batch_time
  FROM stamped_transactions GROUP BY ALL
), first AS (
  SELECT *, row_number() OVER (PARTITION BY trn_invc_id, trn_line ORDER BY batch_time ASC, trn_invc_id DESC NULLS LAST,
    trn_line DESC NULLS LAST, cstmr_id DESC NULLS LAST, trn_prd_id DESC NULLS LAST, trn_size DESC NULLS LAST,
    trn_clr DESC NULLS LAST, trn_unit_prc DESC NULLS LAST, trn_qty DESC NULLS LAST, trn_date DESC NULLS LAST,
    trn_dscnt DESC NULLS LAST, trn_line_ttl DESC NULLS LAST, str_id DESC NULLS LAST, emply_id DESC NULLS LAST,
    trn_crncy DESC NULLS LAST, trn_crncy_sbl DESC NULLS LAST, trn_sku DESC NULLS LAST, trn_type DESC NULLS LAST,
    trn_pymnt_mthd DESC NULLS LAST, trn_invc_ttl DESC NULLS LAST) AS rn
  FROM stamped_transactions
)
SELECT v.trn_invc_id, v.trn_line, v.versions, v.batches, v.first_batch_time, v.last_batch_time,
  f.trn_qty AS first_qty, s.trn_qty AS last_qty, f.trn_line_ttl AS first_total, s.trn_line_ttl AS last_total
FROM v
JOIN first f ON f.rn = 1 AND f.trn_invc_id IS NOT DISTINCT FROM v.trn_invc_id AND f.trn_line IS NOT DISTINCT FROM v.trn_line
JOIN snapshot_transactions s ON s.trn_invc_id IS NOT DISTINCT FROM v.trn_invc_id AND s.trn_line IS NOT DISTINCT FROM v.trn_line
WHERE v.versions >= 2
