-- uses: sale_times
-- Dated transaction rows with their sale day.
SELECT * EXCLUDE (src_file, sale_time), CAST(sale_time AS DATE) AS day FROM sale_times WHERE sale_time IS NOT NULL
