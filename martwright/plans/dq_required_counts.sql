-- Missing (NULL or empty) values per column of the transaction drops.
SELECT field, CAST(missing AS BIGINT) AS missing, (SELECT count(*) FROM raw_transactions) AS total
FROM (
  UNPIVOT (
    SELECT
      count_if(trn_invc_id IS NULL OR trn_invc_id = '') AS trn_invc_id, count_if(trn_line IS NULL OR trn_line = '') AS trn_line,
      count_if(cstmr_id IS NULL OR cstmr_id = '') AS cstmr_id, count_if(trn_prd_id IS NULL OR trn_prd_id = '') AS trn_prd_id,
      count_if(trn_size IS NULL OR trn_size = '') AS trn_size, count_if(trn_clr IS NULL OR trn_clr = '') AS trn_clr,
      count_if(trn_unit_prc IS NULL OR trn_unit_prc = '') AS trn_unit_prc, count_if(trn_qty IS NULL OR trn_qty = '') AS trn_qty,
      count_if(trn_date IS NULL OR trn_date = '') AS trn_date, count_if(trn_dscnt IS NULL OR trn_dscnt = '') AS trn_dscnt,
      count_if(trn_line_ttl IS NULL OR trn_line_ttl = '') AS trn_line_ttl, count_if(str_id IS NULL OR str_id = '') AS str_id,
      count_if(emply_id IS NULL OR emply_id = '') AS emply_id, count_if(trn_crncy IS NULL OR trn_crncy = '') AS trn_crncy,
      count_if(trn_crncy_sbl IS NULL OR trn_crncy_sbl = '') AS trn_crncy_sbl, count_if(trn_sku IS NULL OR trn_sku = '') AS trn_sku,
      count_if(trn_type IS NULL OR trn_type = '') AS trn_type, count_if(trn_pymnt_mthd IS NULL OR trn_pymnt_mthd = '') AS trn_pymnt_mthd,
      count_if(trn_invc_ttl IS NULL OR trn_invc_ttl = '') AS trn_invc_ttl, count_if(src_file IS NULL OR src_file = '') AS src_file
    FROM raw_transactions
  ) ON COLUMNS(*) INTO NAME field VALUE missing
)
