-- uses: type_flight_records
SELECT *, null_records + repeated_keys = 0 AS accepted, if(accepted, records, 0) AS written_rows
FROM (
    SELECT
        'flights' AS target,
        source_file AS batch,
        count(*) AS records,
        count(*) FILTER (
            fl_date IS NULL OR op_unique_carrier IS NULL OR origin IS NULL OR dest IS NULL
        ) AS null_records,
        0 AS repeated_keys
    FROM type_flight_records
    GROUP BY source_file
    UNION ALL
    SELECT
        'airports',
        'hub_list',
        count(*),
        count(*) FILTER (iata_code IS NULL OR latitude IS NULL OR longitude IS NULL),
        count(DISTINCT iata_code) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY iata_code) AS copies FROM hub_list)
    HAVING count(*) > 0
)
