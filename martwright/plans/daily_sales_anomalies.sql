-- uses: store_days
-- Store-days more than three standard deviations from the store's mean day.
WITH d AS (SELECT store_id, weather_date, CAST(sales AS DOUBLE) AS sales FROM store_days),
s AS (SELECT store_id, avg(sales) AS store_mean, stddev_samp(sales) AS store_stddev, count(sales) AS n FROM d GROUP BY store_id)
SELECT d.store_id, d.weather_date, d.sales, s.store_mean, s.store_stddev, (d.sales - s.store_mean) / s.store_stddev AS z
FROM d JOIN s USING (store_id)
WHERE s.n >= 2 AND s.store_stddev > 0 AND abs(d.sales - s.store_mean) > 3 * s.store_stddev
