-- uses: stamped_transactions
-- Replay of the batches in stamp order: the snapshot after each batch, summarised.
WITH batches AS (
  SELECT DISTINCT batch_id, batch_time FROM stamped_transactions
), states AS (
  SELECT b.batch_id AS after_batch, b.batch_time AS after_time, t.*,
    row_number() OVER (PARTITION BY b.batch_id, t.trn_invc_id, t.trn_line
      ORDER BY t.batch_time DESC, t.trn_invc_id DESC NULLS LAST, t.trn_line DESC NULLS LAST, t.cstmr_id DESC NULLS LAST,
        t.trn_prd_id DESC NULLS LAST, t.trn_size DESC NULLS LAST, t.trn_clr DESC NULLS LAST, t.trn_unit_prc DESC NULLS LAST,
        t.trn_qty DESC NULLS LAST, t.trn_date DESC NULLS LAST, t.trn_dscnt DESC NULLS LAST, t.trn_line_ttl DESC NULLS LAST,
        t.str_id DESC NULLS LAST, t.emply_id DESC NULLS LAST, t.trn_crncy DESC NULLS LAST, t.trn_crncy_sbl DESC NULLS LAST,
        t.trn_sku DESC NULLS LAST, t.trn_type DESC NULLS LAST, t.trn_pymnt_mthd DESC NULLS LAST,
        t.trn_invc_ttl DESC NULLS LAST) AS rn
  FROM batches b JOIN stamped_transactions t ON t.batch_time <= b.batch_time
), keys AS (
  SELECT trn_invc_id, trn_line, min(batch_time) AS first_time FROM stamped_transactions GROUP BY ALL
), touched AS (
  SELECT DISTINCT t.batch_id, t.trn_invc_id, t.trn_line, k.first_time < t.batch_time AS seen_before
  FROM stamped_transactions t JOIN keys k ON t.trn_invc_id IS NOT DISTINCT FROM k.trn_invc_id AND t.trn_line IS NOT DISTINCT FROM k.trn_line
)
SELECT s.after_batch AS batch_dir, s.after_time AS batch_time,
  (SELECT count_if(NOT seen_before) FROM touched x WHERE x.batch_id = s.after_batch) AS new_keys,
  (SELECT count_if(seen_before) FROM touched x WHERE x.batch_id = s.after_batch) AS changed_keys,
  count(*) AS keys_after, CAST(sum(trn_line_ttl) AS DECIMAL(20,2)) AS sales_after
FROM states s WHERE rn = 1 GROUP BY s.after_batch, s.after_time
