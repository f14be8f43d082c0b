-- Rule violations of the raw customer drops, one row per field and rule.
WITH v AS (
  SELECT
    count_if(cstmr_id IS NULL OR cstmr_id = '') AS id_req,
    count(cstmr_id) - count(DISTINCT cstmr_id) AS id_uniq,
    count_if(cstmr_name IS NULL OR cstmr_name = '') AS name_req,
    count_if(cstmr_email IS NULL OR cstmr_email = '') AS email_req,
    count_if(cstmr_email IS NOT NULL AND NOT regexp_matches(cstmr_email, '^[^@\s]+@[^@\s]+$')) AS email_fmt,
    count_if(cstmr_tel IS NOT NULL AND NOT regexp_matches(cstmr_tel, '^[0-9+() .x-]+$')) AS tel_fmt,
    count_if(cstmr_gender IS NOT NULL AND cstmr_gender NOT IN ('M', 'F')) AS gender_allowed
  FROM raw_customers
), long AS (
  SELECT 'cstmr_id' AS field, 'required' AS rule, id_req AS violations FROM v
  UNION ALL SELECT 'cstmr_id', 'unique', id_uniq FROM v
  UNION ALL SELECT 'cstmr_name', 'required', name_req FROM v
  UNION ALL SELECT 'cstmr_email', 'required', email_req FROM v
  UNION ALL SELECT 'cstmr_email', 'format', email_fmt FROM v
  UNION ALL SELECT 'cstmr_tel', 'format', tel_fmt FROM v
  UNION ALL SELECT 'cstmr_gender', 'allowed', gender_allowed FROM v
)
SELECT 'customers' AS table_name, field, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM long
