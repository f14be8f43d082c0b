-- uses: snapshot_transactions
-- Invoices whose line totals do not add up to the stated total.
WITH t AS (SELECT * FROM snapshot_transactions WHERE trn_invc_id IS NOT NULL),
m AS (
  SELECT trn_invc_id, trn_invc_ttl, row_number() OVER (PARTITION BY trn_invc_id ORDER BY count(*) DESC, trn_invc_ttl DESC) AS rn
  FROM t WHERE trn_invc_ttl IS NOT NULL GROUP BY trn_invc_id, trn_invc_ttl
), s AS (
  SELECT trn_invc_id, count(*) AS lines, count_if(trn_line_ttl IS NULL) AS null_lines,
    CAST(sum(trn_line_ttl) AS DECIMAL(20,2)) AS lines_sum
  FROM t GROUP BY trn_invc_id
)
SELECT s.trn_invc_id, s.lines, s.null_lines, s.lines_sum, m.trn_invc_ttl AS stated_total,
  CAST(s.lines_sum - m.trn_invc_ttl AS DECIMAL(21,2)) AS difference
FROM s LEFT JOIN m ON m.trn_invc_id = s.trn_invc_id AND m.rn = 1
WHERE m.trn_invc_ttl IS NULL OR s.null_lines > 0 OR s.lines_sum IS DISTINCT FROM m.trn_invc_ttl
