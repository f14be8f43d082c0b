-- One row per distinct typed discount content, with its latest batch.
WITH raw AS (
  SELECT *, split_part(src_file, '/', 1) AS folder FROM raw_discounts
), typed AS (
  SELECT
    coalesce(
      CASE WHEN regexp_full_match(trim(dscnt_start_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(dscnt_start_date, ' '), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(dscnt_start_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(dscnt_start_date, ' '), '%d/%m/%Y') AS DATE) END
    ) AS dscnt_start_date,
    coalesce(
      CASE WHEN regexp_full_match(trim(dscnt_end_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(dscnt_end_date, ' '), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(trim(dscnt_end_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(dscnt_end_date, ' '), '%d/%m/%Y') AS DATE) END
    ) AS dscnt_end_date,
    CASE WHEN regexp_full_match(trim(dscnt_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(dscnt_value, ' ') AS DECIMAL(3,2)) END AS dscnt_value,
    trim(dscnt_desc, ' ') AS dscnt_desc,
    trim(dscnt_ctgry, ' ') AS dscnt_ctgry,
    trim(dscnt_sub_ctgry, ' ') AS dscnt_sub_ctgry,
    folder AS batch_id,
    try_strptime(right(folder, 19), '%Y-%m-%d_%H-%M-%S') AS batch_time
  FROM raw
  WHERE regexp_full_match(folder, 'discounts_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY dscnt_start_date, dscnt_end_date, dscnt_value, dscnt_desc, dscnt_ctgry, dscnt_sub_ctgry
    ORDER BY batch_time DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM typed WHERE batch_time IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
