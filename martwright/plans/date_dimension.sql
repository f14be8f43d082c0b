-- uses: date_bounds
-- The date dimension over every day of the sale span.
WITH d AS (
  SELECT CAST(g.day AS DATE) AS full_date
  FROM date_bounds b, LATERAL (SELECT unnest(generate_series(b.first_day, b.last_day, INTERVAL 1 DAY)) AS day) g
)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date, dayname(full_date) AS day_of_week,
  CASE WHEN isodow(full_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS weekday_indicator,
  'Non-Holiday' AS holiday_indicator, CAST(day(full_date) AS INTEGER) AS day_in_month,
  CAST(dayofyear(full_date) AS INTEGER) AS day_in_year, CAST(week(full_date) AS INTEGER) AS week_in_year,
  last_day(full_date) = full_date AS is_last_day_in_month, CAST(month(full_date) AS INTEGER) AS calendar_month,
  monthname(full_date) AS calendar_month_name, CAST(quarter(full_date) AS INTEGER) AS calendar_quarter,
  CAST(year(full_date) AS INTEGER) AS calendar_year, CAST((month(full_date) + 2) % 12 + 1 AS INTEGER) AS fiscal_month,
  CAST(((month(full_date) + 2) % 12) // 3 + 1 AS INTEGER) AS fiscal_quarter,
  CAST(CASE WHEN month(full_date) >= 3 THEN year(full_date) ELSE year(full_date) - 1 END AS INTEGER) AS fiscal_year
FROM d
