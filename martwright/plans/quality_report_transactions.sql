-- Rule violations of the raw transaction drops, one row per field and rule.
WITH n AS (
  SELECT *, CASE WHEN regexp_full_match(trim(trn_dscnt, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trn_dscnt, ' ') AS DECIMAL(38,12)) END AS dscnt
  FROM raw_transactions
), v AS (
  SELECT
    count_if(trn_invc_id IS NULL OR trn_invc_id = '') AS a, count_if(trn_line IS NULL OR trn_line = '') AS b,
    count_if(cstmr_id IS NULL OR cstmr_id = '') AS c, count_if(trn_prd_id IS NULL OR trn_prd_id = '') AS d,
    count_if(trn_unit_prc IS NULL OR trn_unit_prc = '') AS e, count_if(trn_qty IS NULL OR trn_qty = '') AS f,
    count_if(trn_date IS NULL OR trn_date = '') AS g,
    count_if(trn_date IS NOT NULL AND NOT regexp_matches(trn_date, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')) AS g_fmt,
    count_if(trn_dscnt IS NULL OR trn_dscnt = '') AS h, count_if(dscnt < 0) AS h_min, count_if(dscnt > 1) AS h_max,
    count_if(trn_type IS NOT NULL AND trn_type NOT IN ('Sale', 'Return')) AS t_allowed
  FROM n
), long AS (
  SELECT 'trn_invc_id' AS field, 'required' AS rule, a AS violations FROM v
  UNION ALL SELECT 'trn_line', 'required', b FROM v
  UNION ALL SELECT 'cstmr_id', 'required', c FROM v
  UNION ALL SELECT 'trn_prd_id', 'required', d FROM v
  UNION ALL SELECT 'trn_unit_prc', 'required', e FROM v
  UNION ALL SELECT 'trn_qty', 'required', f FROM v
  UNION ALL SELECT 'trn_date', 'required', g FROM v
  UNION ALL SELECT 'trn_date', 'format', g_fmt FROM v
  UNION ALL SELECT 'trn_dscnt', 'required', h FROM v
  UNION ALL SELECT 'trn_dscnt', 'min', h_min FROM v
  UNION ALL SELECT 'trn_dscnt', 'max', h_max FROM v
  UNION ALL SELECT 'trn_type', 'allowed', t_allowed FROM v
)
SELECT 'transactions' AS table_name, field, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM long
