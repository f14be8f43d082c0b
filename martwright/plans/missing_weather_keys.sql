-- uses: weather_lookup_keys, weather_snapshot
-- Wanted weather keys not in the cache.
SELECT k.* FROM weather_lookup_keys k
WHERE NOT EXISTS (SELECT 1 FROM weather_snapshot w WHERE w.weather_date = k.weather_date
  AND w.lat4 = round(k.latitude, 4) AND w.lon4 = round(k.longitude, 4))
