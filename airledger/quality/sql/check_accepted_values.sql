-- uses: stg_ingestion_runs
SELECT *, count(*) AS occurrences
FROM (
    SELECT 'status' AS column_name, status AS text_value, NULL::DOUBLE AS number_value
    FROM stg_ingestion_runs WHERE status NOT IN ('ok', 'error')
    UNION ALL
    SELECT 'cancelled', NULL, cancelled FROM flights WHERE cancelled NOT IN (0, 1)
    UNION ALL
    SELECT 'diverted', NULL, diverted FROM flights WHERE diverted NOT IN (0, 1)
)
GROUP BY ALL
