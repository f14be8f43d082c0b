-- uses: sale_times
-- Day of each sale time as a date and as text.
SELECT trn_invc_id, trn_line, trn_date, CAST(sale_time AS DATE) AS sale_day, strftime(CAST(sale_time AS DATE), '%Y-%m-%d') AS sale_day_text
FROM sale_times
