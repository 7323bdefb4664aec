-- uses: stg_ingestion_runs
SELECT
    year, month, run_id,
    row_count AS audited_rows,
    coalesce(n, 0) AS stored_rows,
    if(row_count IS NULL, 'unaudited', if(row_count = stored_rows, 'match', 'mismatch')) AS result
FROM (
    SELECT DISTINCT ON (notes) notes[1:4]::INTEGER AS year, notes[6:7]::INTEGER AS month, run_id, row_count
    FROM stg_ingestion_runs
    WHERE source_name = 'bts_flights' AND status = 'ok' AND regexp_full_match(notes, '\d{4}-\d\d')
    ORDER BY notes, finished_at DESC NULLS LAST, run_id DESC
)
FULL JOIN (
    SELECT year, month, count(*) AS n FROM flights WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY ALL
) USING (year, month)
