-- uses: type_flight_records
SELECT * EXCLUDE (record_id)
FROM type_flight_records
WHERE year = 2024 AND month = 11
    AND COLUMNS(['fl_date', 'op_unique_carrier', 'origin', 'dest']) IS NOT NULL
