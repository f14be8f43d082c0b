-- uses: star_join, weather_snapshot
-- Share of joined lines that found weather, per store and month.
WITH l AS (
  SELECT j.str_id, CAST(j.trn_date AS DATE) AS sale_day, w.weather_date IS NOT NULL AS has_weather
  FROM star_join j LEFT JOIN weather_snapshot w ON w.weather_date = CAST(j.trn_date AS DATE)
    AND w.lat4 = round(j.str_lat, 4) AND w.lon4 = round(j.str_lon, 4)
)
SELECT str_id, CAST(date_trunc('month', sale_day) AS DATE) AS sale_month, count(*) AS lines,
  count_if(has_weather) AS lines_with_weather, count(DISTINCT sale_day) AS store_days,
  count(DISTINCT CASE WHEN has_weather THEN sale_day END) AS store_days_with_weather,
  count_if(has_weather) / count(*) AS coverage
FROM l GROUP BY ALL
