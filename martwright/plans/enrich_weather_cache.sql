-- uses: weather_lookup_keys, weather_snapshot
-- Daily weather for every wanted key the archive answers, starting from an empty cache.
SELECT k.weather_date, k.city, k.country, k.latitude, k.longitude, w.temperature_avg, w.precipitation, w.rain, w.showers, w.snowfall
FROM weather_lookup_keys k JOIN weather_snapshot w ON w.weather_date = k.weather_date
  AND w.lat4 = round(k.latitude, 4) AND w.lon4 = round(k.longitude, 4)
