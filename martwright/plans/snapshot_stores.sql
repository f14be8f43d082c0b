-- Latest typed version of every store.
WITH raw AS (
  SELECT *, split_part(src_file, '/', 1) AS folder FROM raw_stores
), typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(str_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(str_id, ' ') AS BIGINT) END AS str_id,
    trim(str_cntry, ' ') AS str_cntry,
    trim(str_city, ' ') AS str_city,
    trim(str_name, ' ') AS str_name,
    CASE WHEN regexp_full_match(trim(str_emply_num, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(str_emply_num, ' ') AS INTEGER) END AS str_emply_num,
    trim(str_zip_cd, ' ') AS str_zip_cd,
    CASE WHEN regexp_full_match(trim(str_lat, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(str_lat, ' ') AS DECIMAL(9,6)) END AS str_lat,
    CASE WHEN regexp_full_match(trim(str_lon, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(str_lon, ' ') AS DECIMAL(9,6)) END AS str_lon,
    folder AS batch_id,
    try_strptime(right(folder, 19), '%Y-%m-%d_%H-%M-%S') AS batch_time
  FROM raw
  WHERE regexp_full_match(folder, 'stores_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY str_id
    ORDER BY batch_time DESC NULLS LAST, str_id DESC NULLS LAST, str_cntry DESC NULLS LAST, str_city DESC NULLS LAST,
      str_name DESC NULLS LAST, str_emply_num DESC NULLS LAST, str_zip_cd DESC NULLS LAST, str_lat DESC NULLS LAST,
      str_lon DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM typed WHERE batch_time IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
