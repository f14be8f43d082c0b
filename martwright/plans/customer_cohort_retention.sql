-- uses: snapshot_transactions
-- Customers of each first-purchase month and how many of them buy again in each later month.
WITH bought AS (
  SELECT cstmr_id, date_trunc('month', trn_date)::DATE AS month, trn_line_ttl FROM snapshot_transactions
  WHERE cstmr_id IS NOT NULL AND trn_date IS NOT NULL AND lower(trim(trn_type)) = 'sale'
), cohorts AS (
  SELECT cstmr_id, min(month) AS cohort_month FROM bought GROUP BY cstmr_id
), sizes AS (
  SELECT cohort_month, count(*) AS customers FROM cohorts GROUP BY cohort_month
), grid AS (
  SELECT cohort_month, customers,
    unnest(range(0, date_diff('month', cohort_month, (SELECT max(month) FROM bought)) + 1)) AS months_after
  FROM sizes
)
SELECT g.cohort_month, g.months_after, g.customers, count(DISTINCT b.cstmr_id) AS active,
  count(DISTINCT b.cstmr_id) / g.customers AS retention, CAST(coalesce(sum(b.trn_line_ttl), 0) AS DECIMAL(20,2)) AS sales_total
FROM grid g LEFT JOIN (SELECT * FROM bought JOIN cohorts USING (cstmr_id)) b
  ON b.cohort_month = g.cohort_month AND date_diff('month', g.cohort_month, b.month) = g.months_after
GROUP BY g.cohort_month, g.months_after, g.customers
