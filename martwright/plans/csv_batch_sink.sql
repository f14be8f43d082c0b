-- uses: cleanse_customers
-- Cleansed customers as text, dates as yyyy-MM-dd.
SELECT cstmr_id, cstmr_name, cstmr_email, cstmr_tel, cstmr_city, cstmr_cntry, cstmr_gender,
  strftime(cstmr_birthdate, '%Y-%m-%d') AS cstmr_birthdate, cstmr_job_title, src_file
FROM cleanse_customers
