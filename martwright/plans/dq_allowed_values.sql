-- Values outside the allowed lists.
SELECT 'cstmr_gender' AS field, count_if(cstmr_gender IS NOT NULL AND cstmr_gender NOT IN ('M', 'F')) AS violations FROM raw_customers
UNION ALL SELECT 'trn_type', count_if(trn_type IS NOT NULL AND trn_type NOT IN ('Sale', 'Return')) FROM raw_transactions
