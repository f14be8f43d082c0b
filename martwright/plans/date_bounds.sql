-- uses: sale_times
-- First and last sale day and the number of dated rows.
SELECT CAST(min(sale_time) AS DATE) AS first_day, CAST(max(sale_time) AS DATE) AS last_day, count(sale_time) AS dated_rows
FROM sale_times
