-- The load ledger with every column as text.
SELECT CAST(ledger_id AS VARCHAR) AS ledger_id, run_id, source_system, dest_system, source_name, dest_name,
  CAST(source_created_at AS VARCHAR) AS source_created_at, CAST(dest_created_at AS VARCHAR) AS dest_created_at,
  CAST(duration AS VARCHAR) AS duration, CAST(record_count AS VARCHAR) AS record_count, status, message, load_type,
  CAST(created_at AS VARCHAR) AS created_at
FROM load_ledger
