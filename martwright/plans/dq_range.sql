-- Discounts below 0 or above 1, compared as numbers.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(trim(trn_dscnt, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(trn_dscnt, ' ') AS DECIMAL(38,12)) END AS v FROM raw_transactions
), d AS (
  SELECT CASE WHEN regexp_full_match(trim(dscnt_value, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(dscnt_value, ' ') AS DECIMAL(38,12)) END AS v FROM raw_discounts
)
SELECT 'raw_transactions' AS table_name, 'trn_dscnt' AS field, 'min' AS rule, count_if(v < 0) AS violations FROM t
UNION ALL SELECT 'raw_transactions', 'trn_dscnt', 'max', count_if(v > 1) FROM t
UNION ALL SELECT 'raw_discounts', 'dscnt_value', 'min', count_if(v < 0) FROM d
UNION ALL SELECT 'raw_discounts', 'dscnt_value', 'max', count_if(v > 1) FROM d
