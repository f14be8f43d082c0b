-- uses: location_lookup
-- Distinct complete store-day locations that had a sale.
SELECT DISTINCT sale_day AS weather_date, store_city AS city, store_country AS country, store_lat AS latitude, store_lon AS longitude
FROM location_lookup WHERE sale_day IS NOT NULL AND store_lat IS NOT NULL AND store_lon IS NOT NULL
