-- Product drops with every business column trimmed of spaces.
SELECT trim(prd_id, ' ') AS prd_id, trim(prd_ctgry, ' ') AS prd_ctgry, trim(prd_sub_ctgry, ' ') AS prd_sub_ctgry,
  trim(prd_desc_pt, ' ') AS prd_desc_pt, trim(prd_desc_de, ' ') AS prd_desc_de, trim(prd_desc_fr, ' ') AS prd_desc_fr,
  trim(prd_desc_es, ' ') AS prd_desc_es, trim(prd_desc_en, ' ') AS prd_desc_en, trim(prd_desc_zh, ' ') AS prd_desc_zh,
  trim(prd_color, ' ') AS prd_color, trim(prd_sizes, ' ') AS prd_sizes, trim(prd_cost, ' ') AS prd_cost, src_file
FROM raw_products
