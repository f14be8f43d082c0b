-- uses: sale_times
-- Calendar attributes of every sale day.
WITH d AS (SELECT DISTINCT CAST(sale_time AS DATE) AS full_date FROM sale_times WHERE sale_time IS NOT NULL)
SELECT full_date, CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, dayname(full_date) AS day_of_week,
  CASE WHEN isodow(full_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS weekday_indicator,
  'Non-Holiday' AS holiday_indicator, CAST(day(full_date) AS INTEGER) AS day_in_month,
  CAST(dayofyear(full_date) AS INTEGER) AS day_in_year, CAST(week(full_date) AS INTEGER) AS week_in_year,
  last_day(full_date) = full_date AS is_last_day_in_month, CAST(month(full_date) AS INTEGER) AS calendar_month,
  monthname(full_date) AS calendar_month_name, CAST(quarter(full_date) AS INTEGER) AS calendar_quarter,
  CAST(year(full_date) AS INTEGER) AS calendar_year
FROM d
