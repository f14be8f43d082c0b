-- E-mails trimmed and lower-cased.
SELECT cstmr_id, cstmr_email, lower(trim(cstmr_email, ' ')) AS email_norm FROM raw_customers
