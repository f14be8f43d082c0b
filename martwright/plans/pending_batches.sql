-- Stamped batches without a success row in the ledger for their table.
WITH b AS (
  SELECT 'transactions' AS dest_name, split_part(src_file, '/', 1) AS batch_dir FROM raw_transactions
  WHERE regexp_full_match(split_part(src_file, '/', 1), 'transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}')
  UNION ALL
  SELECT 'customers', split_part(src_file, '/', 1) FROM raw_customers
  WHERE regexp_full_match(split_part(src_file, '/', 1), 'customers_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}')
)
SELECT dest_name, batch_dir, count(*) AS row_count FROM b
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.dest_name = b.dest_name AND l.source_name = b.batch_dir AND l.status = 'success')
GROUP BY dest_name, batch_dir
