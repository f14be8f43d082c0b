-- Distinct leading folders of transaction and customer drops with prefix and stamp time.
WITH f AS (
  SELECT DISTINCT split_part(src_file, '/', 1) AS batch_name FROM (
    SELECT src_file FROM raw_transactions UNION ALL SELECT src_file FROM raw_customers)
)
SELECT batch_name,
  CASE WHEN regexp_full_match(batch_name, '.*_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN left(batch_name, length(batch_name) - 20)
       WHEN contains(batch_name, '_') THEN regexp_extract(batch_name, '^(.*)_[^_]*$', 1)
       ELSE batch_name END AS file_prefix,
  CASE WHEN regexp_full_match(batch_name, '.*[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN try_strptime(right(batch_name, 19), '%Y-%m-%d_%H-%M-%S') END AS batch_time
FROM f
