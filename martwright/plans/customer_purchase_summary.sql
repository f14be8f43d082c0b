-- uses: snapshot_transactions, snapshot_customers
-- Invoices, spend and first and last purchase per known customer.
SELECT c.cstmr_id, c.cstmr_cntry, count(DISTINCT t.trn_invc_id) AS invoices, count(*) AS lines,
  CAST(sum(t.trn_line_ttl) AS DECIMAL(20,2)) AS sales_total, min(t.trn_date) AS first_purchase,
  max(t.trn_date) AS last_purchase, count(DISTINCT t.str_id) AS stores
FROM snapshot_transactions t JOIN snapshot_customers c ON t.cstmr_id = c.cstmr_id
GROUP BY c.cstmr_id, c.cstmr_cntry
