-- uses: file_provenance
-- Rows of the three earliest stamped transaction batches.
WITH b AS (
  SELECT DISTINCT batch_dir FROM file_provenance WHERE batch_dir <> ''
), first3 AS (
  SELECT batch_dir FROM b ORDER BY try_strptime(right(batch_dir, 19), '%Y-%m-%d_%H-%M-%S'), batch_dir LIMIT 3
)
SELECT * FROM file_provenance WHERE batch_dir IN (SELECT batch_dir FROM first3)
