-- uses: snapshot_transactions, snapshot_stores
-- Current lines with their store location, kept without a store.
SELECT t.trn_invc_id, t.trn_line, t.str_id, CAST(t.trn_date AS DATE) AS sale_day, s.str_city AS store_city,
  s.str_cntry AS store_country, s.str_lat AS store_lat, s.str_lon AS store_lon
FROM snapshot_transactions t LEFT JOIN snapshot_stores s ON t.str_id = s.str_id
