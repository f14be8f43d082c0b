-- Latest normalised, typed version of every customer.
WITH raw AS (
  SELECT *, split_part(src_file, '/', 1) AS folder FROM raw_customers
), typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(cstmr_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(cstmr_id, ' ') AS BIGINT) END AS cstmr_id,
    trim(cstmr_name, ' ') AS cstmr_name,
    lower(trim(cstmr_email, ' ')) AS cstmr_email,
    regexp_replace(cstmr_tel, '[^0-9+]', '', 'g') AS cstmr_tel,
    trim(cstmr_city, ' ') AS cstmr_city,
    trim(cstmr_cntry, ' ') AS cstmr_cntry,
    trim(cstmr_gender, ' ') AS cstmr_gender,
    coalesce(
      CASE WHEN regexp_full_match(trim(cstmr_birthdate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(cstmr_birthdate, ' '), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(cstmr_birthdate, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(cstmr_birthdate, ' '), '%d/%m/%Y') AS DATE) END
    ) AS cstmr_birthdate,
    trim(cstmr_job_title, ' ') AS cstmr_job_title,
    folder AS batch_id,
    try_strptime(right(folder, 19), '%Y-%m-%d_%H-%M-%S') AS batch_time
  FROM raw
  WHERE regexp_full_match(folder, 'customers_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY cstmr_id
    ORDER BY batch_time DESC NULLS LAST, cstmr_id DESC NULLS LAST, cstmr_name DESC NULLS LAST,
      cstmr_email DESC NULLS LAST, cstmr_tel DESC NULLS LAST, cstmr_city DESC NULLS LAST, cstmr_cntry DESC NULLS LAST,
      cstmr_gender DESC NULLS LAST, cstmr_birthdate DESC NULLS LAST, cstmr_job_title DESC NULLS LAST,
      batch_id DESC NULLS LAST) AS rn
  FROM typed WHERE batch_time IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
