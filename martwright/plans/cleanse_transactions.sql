-- Transaction drops with every business column trimmed of spaces.
SELECT trim(trn_invc_id, ' ') AS trn_invc_id, trim(trn_line, ' ') AS trn_line, trim(cstmr_id, ' ') AS cstmr_id,
  trim(trn_prd_id, ' ') AS trn_prd_id, trim(trn_size, ' ') AS trn_size, trim(trn_clr, ' ') AS trn_clr,
  trim(trn_unit_prc, ' ') AS trn_unit_prc, trim(trn_qty, ' ') AS trn_qty, trim(trn_date, ' ') AS trn_date,
  trim(trn_dscnt, ' ') AS trn_dscnt, trim(trn_line_ttl, ' ') AS trn_line_ttl, trim(str_id, ' ') AS str_id,
  trim(emply_id, ' ') AS emply_id, trim(trn_crncy, ' ') AS trn_crncy, trim(trn_crncy_sbl, ' ') AS trn_crncy_sbl,
  trim(trn_sku, ' ') AS trn_sku, trim(trn_type, ' ') AS trn_type, trim(trn_pymnt_mthd, ' ') AS trn_pymnt_mthd,
  trim(trn_invc_ttl, ' ') AS trn_invc_ttl, src_file
FROM raw_transactions
