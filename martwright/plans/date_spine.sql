-- uses: sale_times, date_bounds
-- Every day of the sale span with whether it had sales.
SELECT CAST(g.day AS DATE) AS day, CAST(g.day AS DATE) IN (SELECT CAST(sale_time AS DATE) FROM sale_times WHERE sale_time IS NOT NULL) AS day_has_sales
FROM date_bounds b, LATERAL (SELECT unnest(generate_series(b.first_day, b.last_day, INTERVAL 1 DAY)) AS day) g
