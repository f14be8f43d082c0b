-- uses: file_provenance
-- Stamped transaction batches with row and file counts.
WITH p AS (
  SELECT coalesce(regexp_extract(src_file, 'transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}', 0), '') AS batch_dir, src_file
  FROM raw_transactions
)
SELECT batch_dir, try_strptime(right(batch_dir, 19), '%Y-%m-%d_%H-%M-%S') AS batch_time, count(*) AS row_count,
  count(DISTINCT src_file) AS files
FROM p WHERE batch_dir <> '' GROUP BY batch_dir
