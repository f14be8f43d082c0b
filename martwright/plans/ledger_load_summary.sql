-- Load outcomes per destination table and month.
WITH b AS (
  SELECT dest_name, CAST(date_trunc('month', source_created_at) AS DATE) AS load_month, source_name,
    count(*) AS attempts, count_if(status = 'success') AS successes, count_if(status = 'fail') AS failures,
    count_if(status = 'running') AS running, sum(CASE WHEN status = 'success' THEN record_count END) AS rows_loaded
  FROM load_ledger GROUP BY ALL
), d AS (
  SELECT dest_name, CAST(date_trunc('month', source_created_at) AS DATE) AS load_month,
    avg(duration) AS mean_duration, max(duration) AS max_duration
  FROM load_ledger GROUP BY ALL
)
SELECT b.dest_name, b.load_month, CAST(sum(attempts) AS BIGINT) AS attempts, CAST(sum(successes) AS BIGINT) AS successes,
  CAST(sum(failures) AS BIGINT) AS failures, CAST(sum(running) AS BIGINT) AS running,
  count_if(successes > 0) AS batches_loaded, count_if(successes >= 2) AS double_loaded,
  CAST(sum(rows_loaded) AS BIGINT) AS rows_loaded, any_value(d.mean_duration) AS mean_duration, any_value(d.max_duration) AS max_duration
FROM b JOIN d ON b.dest_name = d.dest_name AND b.load_month IS NOT DISTINCT FROM d.load_month
GROUP BY b.dest_name, b.load_month
