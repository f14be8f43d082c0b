-- Store drops in the serving layout.
SELECT str_id AS store_id, str_cntry AS store_country, str_city AS store_city, str_name AS store_name,
  str_emply_num AS store_emp_num, str_lat AS store_lat, str_lon AS store_long, CAST(NULL AS VARCHAR) AS store_region
FROM raw_stores
