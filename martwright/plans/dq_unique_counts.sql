-- Surplus repeated raw values of the id columns.
SELECT 'raw_customers' AS table_name, 'cstmr_id' AS field, count(cstmr_id) - count(DISTINCT cstmr_id) AS duplicates FROM raw_customers
UNION ALL SELECT 'raw_products', 'prd_id', count(prd_id) - count(DISTINCT prd_id) FROM raw_products
UNION ALL SELECT 'raw_stores', 'str_id', count(str_id) - count(DISTINCT str_id) FROM raw_stores
UNION ALL SELECT 'raw_employees', 'emply_id', count(emply_id) - count(DISTINCT emply_id) FROM raw_employees
