SELECT * REPLACE (lower(trim(source_name, ' ')) AS source_name, lower(trim(status, ' ')) AS status)
FROM ingestion_runs
WHERE COLUMNS(['source_name', 'status']) IS NOT NULL
