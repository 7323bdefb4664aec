-- uses: type_flight_records
WITH given AS (
    UNPIVOT (SELECT * EXCLUDE (received_at) FROM flight_records)
    ON COLUMNS(* EXCLUDE (record_id, source_file)) INTO NAME column_name VALUE written
), kept AS (
    UNPIVOT (SELECT record_id, COLUMNS(* EXCLUDE (record_id))::VARCHAR FROM type_flight_records)
    ON COLUMNS(* EXCLUDE (record_id)) INTO NAME column_name VALUE typed
)
SELECT
    source_file,
    column_name,
    count(*) AS given_count,
    count(*) - count(typed) AS lost_count,
    min(written) FILTER (typed IS NULL) AS example
FROM given
LEFT JOIN kept USING (record_id, column_name)
WHERE written <> '' AND column_name NOT IN ('op_unique_carrier', 'op_carrier_fl_num', 'origin', 'dest')
GROUP BY ALL
HAVING lost_count > 0
