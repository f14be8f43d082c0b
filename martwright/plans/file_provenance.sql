-- Transaction rows with the first stamped batch name in their path.
SELECT * EXCLUDE (src_file), coalesce(regexp_extract(src_file, 'transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}', 0), '') AS batch_dir
FROM raw_transactions
