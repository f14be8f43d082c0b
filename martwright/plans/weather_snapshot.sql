-- Current daily weather per day and 4-decimal coordinate key, from the latest good fetch.
WITH good AS (
  SELECT fetch_id, weather_date, city, country, fetched_at,
    round(CAST(latitude AS DECIMAL(9,6)), 4) AS lat4,
    round(CAST(longitude AS DECIMAL(9,6)), 4) AS lon4,
    CAST(json_extract(body, '$.hourly.temperature_2m') AS DOUBLE[]) AS t,
    CAST(json_extract(body, '$.hourly.rain') AS DOUBLE[]) AS r,
    CAST(json_extract(body, '$.hourly.showers') AS DOUBLE[]) AS sh,
    CAST(json_extract(body, '$.hourly.snowfall') AS DOUBLE[]) AS sn
  FROM weather_fetches
  WHERE status_code = 200 AND json_valid(body) AND json_type(body, '$.hourly') = 'OBJECT'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY weather_date, lat4, lon4 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM good
)
SELECT weather_date, CAST(lat4 AS DECIMAL(9,4)) AS lat4, CAST(lon4 AS DECIMAL(9,4)) AS lon4, city, country,
  list_avg(t) AS temperature_avg, list_sum(r) AS precipitation, list_sum(r) AS rain,
  list_sum(sh) AS showers, list_sum(sn) AS snowfall
FROM ranked WHERE rn = 1
