-- Customer drops normalised: e-mails trimmed and lower-cased, phones to digits and plus, birth dates parsed.
SELECT trim(cstmr_id, ' ') AS cstmr_id, trim(cstmr_name, ' ') AS cstmr_name,
  lower(trim(cstmr_email, ' ')) AS cstmr_email, regexp_replace(cstmr_tel, '[^0-9+]', '', 'g') AS cstmr_tel,
  trim(cstmr_city, ' ') AS cstmr_city, trim(cstmr_cntry, ' ') AS cstmr_cntry, trim(cstmr_gender, ' ') AS cstmr_gender,
  coalesce(
    CASE WHEN regexp_full_match(trim(cstmr_birthdate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(cstmr_birthdate, ' '), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(cstmr_birthdate, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(cstmr_birthdate, ' '), '%d/%m/%Y') AS DATE) END
  ) AS cstmr_birthdate,
  trim(cstmr_job_title, ' ') AS cstmr_job_title, src_file
FROM raw_customers
