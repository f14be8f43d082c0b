-- Phones reduced to digits and plus signs.
SELECT cstmr_id, cstmr_tel, regexp_replace(cstmr_tel, '[^0-9+]', '', 'g') AS tel_norm FROM raw_customers
