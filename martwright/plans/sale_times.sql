-- Every raw transaction row with its parsed sale time.
SELECT *, CASE WHEN regexp_full_match(trim(trn_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(trim(trn_date, ' ') AS TIMESTAMP) END AS sale_time
FROM raw_transactions
