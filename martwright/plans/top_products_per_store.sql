-- uses: sales_weather_mart
-- The five best-selling products of each store.
WITH p AS (
  SELECT store_id, product_id, any_value(product_category) AS product_category,
    CAST(sum(sales_total) AS DECIMAL(20,2)) AS sales, CAST(sum(quantity_total) AS BIGINT) AS quantity
  FROM sales_weather_mart GROUP BY store_id, product_id
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY sales DESC NULLS LAST, product_id) AS INTEGER) AS sales_rank FROM p
)
SELECT store_id, sales_rank, product_id, product_category, sales, quantity FROM r WHERE sales_rank <= 5
