-- uses: snapshot_transactions
-- Sales per store, currency and month.
SELECT str_id, upper(trim(trn_crncy, ' ')) AS currency, CAST(date_trunc('month', trn_date) AS DATE) AS sale_month,
  CAST(sum(trn_line_ttl) AS DECIMAL(20,2)) AS sales_total, count_if(lower(trim(trn_type, ' ')) = 'sale') AS sale_lines,
  count_if(lower(trim(trn_type, ' ')) = 'return') AS return_lines, count(DISTINCT trn_crncy_sbl) AS symbols
FROM snapshot_transactions WHERE trn_date IS NOT NULL GROUP BY ALL
