-- Latest typed version of every invoice line across stamped transaction batches.
WITH raw AS (
  SELECT *, split_part(src_file, '/', 1) AS folder FROM raw_transactions
), typed AS (
  SELECT
    trim(trn_invc_id, ' ') AS trn_invc_id,
    CASE WHEN regexp_full_match(trim(trn_line, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(trn_line, ' ') AS INTEGER) END AS trn_line,
    CASE WHEN regexp_full_match(trim(cstmr_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(cstmr_id, ' ') AS BIGINT) END AS cstmr_id,
    CASE WHEN regexp_full_match(trim(trn_prd_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(trn_prd_id, ' ') AS BIGINT) END AS trn_prd_id,
    trim(trn_size, ' ') AS trn_size,
    trim(trn_clr, ' ') AS trn_clr,
    CASE WHEN regexp_full_match(trim(trn_unit_prc, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trn_unit_prc, ' ') AS DECIMAL(10,2)) END AS trn_unit_prc,
    CASE WHEN regexp_full_match(trim(trn_qty, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(trn_qty, ' ') AS INTEGER) END AS trn_qty,
    CASE WHEN regexp_full_match(trim(trn_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(trim(trn_date, ' ') AS TIMESTAMP) END AS trn_date,
    CASE WHEN regexp_full_match(trim(trn_dscnt, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trn_dscnt, ' ') AS DECIMAL(3,2)) END AS trn_dscnt,
    CASE WHEN regexp_full_match(trim(trn_line_ttl, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trn_line_ttl, ' ') AS DECIMAL(10,2)) END AS trn_line_ttl,
    CASE WHEN regexp_full_match(trim(str_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(str_id, ' ') AS BIGINT) END AS str_id,
    CASE WHEN regexp_full_match(trim(emply_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(emply_id, ' ') AS BIGINT) END AS emply_id,
    trim(trn_crncy, ' ') AS trn_crncy,
    trim(trn_crncy_sbl, ' ') AS trn_crncy_sbl,
    trim(trn_sku, ' ') AS trn_sku,
    trim(trn_type, ' ') AS trn_type,
    trim(trn_pymnt_mthd, ' ') AS trn_pymnt_mthd,
    CASE WHEN regexp_full_match(trim(trn_invc_ttl, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trn_invc_ttl, ' ') AS DECIMAL(10,2)) END AS trn_invc_ttl,
    folder AS batch_id,
    try_strptime(right(folder, 19), '%Y-%m-%d_%H-%M-%S') AS batch_time
  FROM raw
  WHERE regexp_full_match(folder, 'transactions_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY trn_invc_id, trn_line
    ORDER BY batch_time DESC NULLS LAST, trn_invc_id DESC NULLS LAST, trn_line DESC NULLS LAST,
      cstmr_id DESC NULLS LAST, trn_prd_id DESC NULLS LAST, trn_size DESC NULLS LAST, trn_clr DESC NULLS LAST,
      trn_unit_prc DESC NULLS LAST, trn_qty DESC NULLS LAST, trn_date DESC NULLS LAST, trn_dscnt DESC NULLS LAST,
      trn_line_ttl DESC NULLS LAST, str_id DESC NULLS LAST, emply_id DESC NULLS LAST, trn_crncy DESC NULLS LAST,
      trn_crncy_sbl DESC NULLS LAST, trn_sku DESC NULLS LAST, trn_type DESC NULLS LAST, trn_pymnt_mthd DESC NULLS LAST,
      trn_invc_ttl DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM typed WHERE batch_time IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
