-- Discount drops with dates parsed and text trimmed.
SELECT
  coalesce(
    CASE WHEN regexp_full_match(trim(dscnt_start_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(dscnt_start_date, ' '), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(dscnt_start_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(dscnt_start_date, ' '), '%d/%m/%Y') AS DATE) END
  ) AS dscnt_start_date,
  coalesce(
    CASE WHEN regexp_full_match(trim(dscnt_end_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(dscnt_end_date, ' '), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(dscnt_end_date, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(dscnt_end_date, ' '), '%d/%m/%Y') AS DATE) END
  ) AS dscnt_end_date,
  trim(dscnt_value, ' ') AS dscnt_value, trim(dscnt_desc, ' ') AS dscnt_desc, trim(dscnt_ctgry, ' ') AS dscnt_ctgry,
  trim(dscnt_sub_ctgry, ' ') AS dscnt_sub_ctgry, src_file
FROM raw_discounts
