-- Latest typed version of every employee.
WITH raw AS (
  SELECT *, split_part(src_file, '/', 1) AS folder FROM raw_employees
), typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(emply_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(emply_id, ' ') AS BIGINT) END AS emply_id,
    CASE WHEN regexp_full_match(trim(str_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(str_id, ' ') AS BIGINT) END AS str_id,
    trim(emply_name, ' ') AS emply_name,
    trim(emply_pstn, ' ') AS emply_pstn,
    folder AS batch_id,
    try_strptime(right(folder, 19), '%Y-%m-%d_%H-%M-%S') AS batch_time
  FROM raw
  WHERE regexp_full_match(folder, 'employees_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY emply_id
    ORDER BY batch_time DESC NULLS LAST, emply_id DESC NULLS LAST, str_id DESC NULLS LAST,
      emply_name DESC NULLS LAST, emply_pstn DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM typed WHERE batch_time IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
