-- Birth dates by the first format that fits.
SELECT cstmr_id, cstmr_birthdate,
  coalesce(
    CASE WHEN regexp_full_match(trim(cstmr_birthdate, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(cstmr_birthdate, ' '), '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(trim(cstmr_birthdate, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(trim(cstmr_birthdate, ' '), '%d/%m/%Y') AS DATE) END
  ) AS birth_date
FROM raw_customers
