-- uses: sales_weather_mart
-- Sales per 5-degree temperature band and category.
SELECT CAST(5 * floor(temperature_avg / 5) AS INTEGER) AS band_low, product_category,
  CAST(sum(sales_total) AS DECIMAL(20,2)) AS sales_total, CAST(sum(quantity_total) AS BIGINT) AS quantity_total,
  count(DISTINCT (store_id, weather_date)) AS store_days
FROM sales_weather_mart WHERE temperature_avg IS NOT NULL GROUP BY ALL
