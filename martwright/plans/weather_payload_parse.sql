-- Hourly series of every response body.
WITH p AS (
  SELECT fetch_id, body, coalesce(json_valid(body) AND json_type(body, '$.hourly') = 'OBJECT', false) AS has_hourly FROM weather_fetches
)
SELECT fetch_id, has_hourly,
  CASE WHEN has_hourly THEN CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) END AS temperature_2m,
  CASE WHEN has_hourly THEN CAST(json_extract(body, '$.hourly.rain') AS DOUBLE[]) END AS rain,
  CASE WHEN has_hourly THEN CAST(json_extract(body, '$.hourly.showers') AS DOUBLE[]) END AS showers,
  CASE WHEN has_hourly THEN CAST(json_extract(body, '$.hourly.snowfall') AS DOUBLE[]) END AS snowfall
FROM p
