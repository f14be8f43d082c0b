-- uses: stamped_transactions
-- Days from sale to arrival, with rows that correct an earlier batch.
WITH f AS (
  SELECT trn_invc_id, trn_line, min(batch_time) AS first_batch_time FROM stamped_transactions GROUP BY ALL
)
SELECT CAST(date_diff('day', CAST(t.trn_date AS DATE), CAST(t.batch_time AS DATE)) AS INTEGER) AS lag_days,
  count(*) AS row_count, count_if(t.batch_time > f.first_batch_time) AS corrections
FROM stamped_transactions t JOIN f ON t.trn_invc_id IS NOT DISTINCT FROM f.trn_invc_id AND t.trn_line IS NOT DISTINCT FROM f.trn_line
WHERE t.trn_date IS NOT NULL GROUP BY ALL
