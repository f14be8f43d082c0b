-- Latest typed version of every product.
WITH raw AS (
  SELECT *, split_part(src_file, '/', 1) AS folder FROM raw_products
), typed AS (
  SELECT
    CASE WHEN regexp_full_match(trim(prd_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(prd_id, ' ') AS BIGINT) END AS prd_id,
    trim(prd_ctgry, ' ') AS prd_ctgry,
    trim(prd_sub_ctgry, ' ') AS prd_sub_ctgry,
    trim(prd_desc_pt, ' ') AS prd_desc_pt,
    trim(prd_desc_de, ' ') AS prd_desc_de,
    trim(prd_desc_fr, ' ') AS prd_desc_fr,
    trim(prd_desc_es, ' ') AS prd_desc_es,
    trim(prd_desc_en, ' ') AS prd_desc_en,
    trim(prd_desc_zh, ' ') AS prd_desc_zh,
    trim(prd_color, ' ') AS prd_color,
    trim(prd_sizes, ' ') AS prd_sizes,
    CASE WHEN regexp_full_match(trim(prd_cost, ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(trim(prd_cost, ' ') AS DECIMAL(10,2)) END AS prd_cost,
    folder AS batch_id,
    try_strptime(right(folder, 19), '%Y-%m-%d_%H-%M-%S') AS batch_time
  FROM raw
  WHERE regexp_full_match(folder, 'products_[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}')
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY prd_id
    ORDER BY batch_time DESC NULLS LAST, prd_id DESC NULLS LAST, prd_ctgry DESC NULLS LAST, prd_sub_ctgry DESC NULLS LAST,
      prd_desc_pt DESC NULLS LAST, prd_desc_de DESC NULLS LAST, prd_desc_fr DESC NULLS LAST, prd_desc_es DESC NULLS LAST,
      prd_desc_en DESC NULLS LAST, prd_desc_zh DESC NULLS LAST, prd_color DESC NULLS LAST, prd_sizes DESC NULLS LAST,
      prd_cost DESC NULLS LAST, batch_id DESC NULLS LAST) AS rn
  FROM typed WHERE batch_time IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
