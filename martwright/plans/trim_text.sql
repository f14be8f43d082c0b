-- Payment methods trimmed of spaces only.
SELECT trn_invc_id, trn_line, trn_pymnt_mthd, trim(trn_pymnt_mthd, ' ') AS pay_trim FROM raw_transactions
