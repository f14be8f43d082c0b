-- Daily values of every good response.
WITH g AS (
  SELECT fetch_id, weather_date, latitude, longitude,
    CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS t, CAST(json_extract(body, '$.hourly.rain') AS DOUBLE[]) AS r,
    CAST(json_extract(body, '$.hourly.showers') AS DOUBLE[]) AS sh, CAST(json_extract(body, '$.hourly.snowfall') AS DOUBLE[]) AS sn
  FROM weather_fetches WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.hourly') = 'OBJECT'
)
SELECT fetch_id, weather_date, latitude, longitude, list_avg(t) AS temperature_avg, list_sum(r) AS precipitation,
  list_sum(r) AS rain, list_sum(sh) AS showers, list_sum(sn) AS snowfall
FROM g
