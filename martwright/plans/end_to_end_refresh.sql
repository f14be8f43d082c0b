-- uses: sales_weather_mart
-- The refreshed mart equals the sales and weather mart over the same drops.
SELECT * FROM sales_weather_mart
