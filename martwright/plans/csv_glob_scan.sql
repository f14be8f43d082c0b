-- Customer drops as text.
SELECT cstmr_id, cstmr_name, cstmr_email, cstmr_tel, cstmr_city, cstmr_cntry, cstmr_gender, cstmr_birthdate, cstmr_job_title
FROM raw_customers
