-- Rows of the two earliest stamped customer batches.
WITH b AS (
  SELECT DISTINCT split_part(src_file, '/', 1) AS folder FROM raw_customers
  WHERE regexp_full_match(split_part(src_file, '/', 1), 'customers_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}')
), first2 AS (
  SELECT folder FROM b ORDER BY try_strptime(right(folder, 19), '%Y-%m-%d_%H-%M-%S'), folder LIMIT 2
)
SELECT * FROM raw_customers WHERE split_part(src_file, '/', 1) IN (SELECT folder FROM first2)
