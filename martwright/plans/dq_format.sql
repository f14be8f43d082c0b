-- Values where the named format is found nowhere in the text.
SELECT 'cstmr_email' AS field, count_if(cstmr_email IS NOT NULL AND NOT regexp_matches(cstmr_email, '^[^@\s]+@[^@\s]+$')) AS violations FROM raw_customers
UNION ALL SELECT 'cstmr_tel', count_if(cstmr_tel IS NOT NULL AND NOT regexp_matches(cstmr_tel, '^[0-9+() .x-]+$')) FROM raw_customers
