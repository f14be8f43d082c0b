-- uses: snapshot_transactions
-- Pairs of products that share a basket, with support, confidence and lift.
WITH items AS (
  SELECT DISTINCT trn_invc_id AS basket, trn_prd_id AS product FROM snapshot_transactions
  WHERE trn_invc_id IS NOT NULL AND trn_prd_id IS NOT NULL AND lower(trim(trn_type)) = 'sale'
), single AS (
  SELECT product, count(*) AS n FROM items GROUP BY product
), pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS n
  FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product GROUP BY ALL
), total AS (
  SELECT count(DISTINCT basket) AS n FROM items
)
SELECT product_a, product_b, p.n AS pair_baskets, a.n AS baskets_a, b.n AS baskets_b, p.n / t.n AS support,
  p.n / a.n AS confidence_ab, p.n / b.n AS confidence_ba, p.n::DOUBLE * t.n / (a.n::DOUBLE * b.n) AS lift
FROM pairs p JOIN single a ON a.product = product_a JOIN single b ON b.product = product_b CROSS JOIN total t
