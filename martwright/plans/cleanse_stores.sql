-- Store drops with every business column trimmed of spaces.
SELECT trim(str_id, ' ') AS str_id, trim(str_cntry, ' ') AS str_cntry, trim(str_city, ' ') AS str_city,
  trim(str_name, ' ') AS str_name, trim(str_emply_num, ' ') AS str_emply_num, trim(str_zip_cd, ' ') AS str_zip_cd,
  trim(str_lat, ' ') AS str_lat, trim(str_lon, ' ') AS str_lon, src_file
FROM raw_stores
