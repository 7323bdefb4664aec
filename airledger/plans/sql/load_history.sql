-- uses: stg_ingestion_runs
SELECT row_number() OVER (ORDER BY finished_at DESC NULLS FIRST, run_id DESC) AS position, *
FROM stg_ingestion_runs
