SELECT
    row_number() OVER (ORDER BY finished_at DESC NULLS FIRST, run_id DESC)::INTEGER AS position,
    * EXCLUDE (run_id, started_at)
FROM ingestion_runs
QUALIFY position <= 10
