-- uses: snapshot_transactions
-- Products with more than half a percent of all lines, the twenty largest.
WITH c AS (SELECT trn_prd_id, count(*) AS n FROM snapshot_transactions WHERE trn_prd_id IS NOT NULL GROUP BY ALL),
t AS (SELECT count(*) AS total FROM snapshot_transactions)
SELECT trn_prd_id, CAST(n AS DOUBLE) AS lines_est FROM c, t WHERE n * 200 >= total ORDER BY n DESC, trn_prd_id LIMIT 20
