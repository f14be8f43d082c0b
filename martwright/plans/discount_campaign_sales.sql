-- uses: snapshot_transactions, snapshot_products, snapshot_discounts
-- What each discount campaign sold on its days in its product category.
WITH lines AS (
  SELECT t.*, lower(trim(p.prd_ctgry)) AS ctgry, lower(trim(p.prd_sub_ctgry)) AS sub
  FROM snapshot_transactions t JOIN snapshot_products p ON t.trn_prd_id = p.prd_id
  WHERE t.trn_date IS NOT NULL AND lower(trim(t.trn_type)) = 'sale'
)
SELECT dscnt_start_date, dscnt_end_date, dscnt_value, dscnt_desc, dscnt_ctgry, dscnt_sub_ctgry,
  count(l.trn_date) AS eligible_lines, count(*) FILTER (WHERE trn_dscnt = dscnt_value) AS discounted_lines,
  CAST(coalesce(sum(trn_line_ttl) FILTER (WHERE trn_dscnt = dscnt_value), 0) AS DECIMAL(20,2)) AS discounted_sales,
  count(DISTINCT cstmr_id) FILTER (WHERE trn_dscnt = dscnt_value) AS customers
FROM snapshot_discounts d LEFT JOIN lines l
  ON CAST(l.trn_date AS DATE) >= dscnt_start_date AND (dscnt_end_date IS NULL OR CAST(l.trn_date AS DATE) <= dscnt_end_date)
  AND (dscnt_ctgry IS NULL OR lower(trim(dscnt_ctgry)) = l.ctgry) AND (dscnt_sub_ctgry IS NULL OR lower(trim(dscnt_sub_ctgry)) = l.sub)
GROUP BY ALL
