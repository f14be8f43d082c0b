-- uses: snapshot_transactions, snapshot_stores, snapshot_products
-- Current lines with their store and product.
SELECT t.trn_invc_id, t.trn_line, t.trn_date, t.trn_qty, t.trn_line_ttl, s.str_id, s.str_city, s.str_cntry,
  s.str_emply_num, s.str_lat, s.str_lon, p.prd_id, p.prd_ctgry
FROM snapshot_transactions t JOIN snapshot_stores s ON t.str_id = s.str_id JOIN snapshot_products p ON t.trn_prd_id = p.prd_id
