-- uses: snapshot_transactions
-- Share of lines per payment method in each store.
WITH m AS (SELECT str_id, lower(trim(trn_pymnt_mthd, ' ')) AS method, count(*) AS lines FROM snapshot_transactions GROUP BY ALL)
SELECT str_id, method, lines, lines / sum(lines) OVER (PARTITION BY str_id) AS share FROM m
