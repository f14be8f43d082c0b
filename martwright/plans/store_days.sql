-- uses: sales_weather_mart
-- Daily sales per store with the day's weather.
SELECT store_id, weather_date, store_tier, sum(sales_total) AS sales, any_value(temperature_avg) AS temperature_avg,
  any_value(precipitation) AS precipitation
FROM sales_weather_mart GROUP BY store_id, weather_date, store_tier
