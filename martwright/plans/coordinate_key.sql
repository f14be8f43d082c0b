-- uses: snapshot_stores
-- 4-decimal coordinate keys of stores and fetches.
SELECT 'store' AS source, str_id AS id, CAST(round(str_lat, 4) AS DECIMAL(9,4)) AS lat4, CAST(round(str_lon, 4) AS DECIMAL(9,4)) AS lon4 FROM snapshot_stores
UNION ALL
SELECT 'fetch', fetch_id, CAST(round(CAST(latitude AS DECIMAL(9,6)), 4) AS DECIMAL(9,4)), CAST(round(CAST(longitude AS DECIMAL(9,6)), 4) AS DECIMAL(9,4)) FROM weather_fetches
