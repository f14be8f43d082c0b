-- uses: snapshot_transactions, snapshot_employees
-- Lines, invoices and sales per employee.
SELECT e.emply_id, e.emply_name, e.emply_pstn, e.str_id AS home_store, count(*) AS lines,
  count(DISTINCT t.trn_invc_id) AS invoices, CAST(sum(t.trn_line_ttl) AS DECIMAL(20,2)) AS sales_total,
  count_if(t.str_id IS NULL OR t.str_id IS DISTINCT FROM e.str_id) AS other_store_lines
FROM snapshot_transactions t JOIN snapshot_employees e ON t.emply_id = e.emply_id
GROUP BY e.emply_id, e.emply_name, e.emply_pstn, e.str_id
