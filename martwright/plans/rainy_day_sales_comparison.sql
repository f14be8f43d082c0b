-- uses: store_days
-- Mean daily sales on wet against dry days per store.
WITH s AS (
  SELECT store_id, count_if(precipitation > 0) AS wet_days, count_if(precipitation = 0) AS dry_days,
    avg(CASE WHEN precipitation > 0 THEN CAST(sales AS DOUBLE) END) AS wet_mean,
    avg(CASE WHEN precipitation = 0 THEN CAST(sales AS DOUBLE) END) AS dry_mean
  FROM store_days WHERE precipitation IS NOT NULL GROUP BY store_id
)
SELECT *, CASE WHEN dry_mean <> 0 THEN wet_mean / dry_mean END AS ratio FROM s
