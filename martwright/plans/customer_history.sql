-- uses: stamped_customers
-- Every version of each customer with the time span in which it was current.
WITH sent AS (
  SELECT * FROM stamped_customers QUALIFY row_number() OVER (
    PARTITION BY cstmr_id, batch_time
    ORDER BY cstmr_name DESC NULLS LAST, cstmr_email DESC NULLS LAST, cstmr_tel DESC NULLS LAST, cstmr_city DESC NULLS LAST,
      cstmr_cntry DESC NULLS LAST, cstmr_gender DESC NULLS LAST, cstmr_birthdate DESC NULLS LAST,
      cstmr_job_title DESC NULLS LAST) = 1
), compared AS (
  SELECT *, row_number() OVER w AS n,
    {'a': cstmr_name, 'b': cstmr_email, 'c': cstmr_tel, 'd': cstmr_city, 'e': cstmr_cntry, 'f': cstmr_gender,
     'g': cstmr_birthdate, 'h': cstmr_job_title}::VARCHAR AS content
  FROM sent WINDOW w AS (PARTITION BY cstmr_id ORDER BY batch_time)
), versions AS (
  SELECT c.* FROM compared c LEFT JOIN compared p ON p.cstmr_id IS NOT DISTINCT FROM c.cstmr_id AND p.n = c.n - 1
  WHERE p.n IS NULL OR p.content <> c.content
)
SELECT cstmr_id, CAST(row_number() OVER w AS INTEGER) AS version, cstmr_name, cstmr_email, cstmr_tel, cstmr_city, cstmr_cntry,
  cstmr_gender, cstmr_birthdate, cstmr_job_title, batch_time AS valid_from, lead(batch_time) OVER w AS valid_to,
  lead(batch_time) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY cstmr_id ORDER BY batch_time)
