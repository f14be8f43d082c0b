-- uses: star_join, weather_snapshot
-- Joined lines with the day's weather.
SELECT j.trn_invc_id, j.trn_line, CAST(j.trn_date AS DATE) AS sale_day, w.temperature_avg, w.precipitation
FROM star_join j LEFT JOIN weather_snapshot w ON w.weather_date = CAST(j.trn_date AS DATE)
  AND w.lat4 = round(j.str_lat, 4) AND w.lon4 = round(j.str_lon, 4)
