-- uses: sales_weather_mart
-- Mart sales per fiscal quarter, weekday or weekend, and tier.
SELECT CAST(CASE WHEN month(weather_date) >= 3 THEN year(weather_date) ELSE year(weather_date) - 1 END AS INTEGER) AS fiscal_year,
  CAST(((month(weather_date) + 2) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
  CASE WHEN isodow(weather_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS weekday_indicator, store_tier,
  CAST(sum(sales_total) AS DECIMAL(20,2)) AS sales_total, CAST(sum(quantity_total) AS BIGINT) AS quantity_total,
  count(DISTINCT (store_id, weather_date)) AS store_days, count(*) AS mart_rows
FROM sales_weather_mart GROUP BY ALL
