WITH numbers AS (
    SELECT
        record_id,
        try_cast(regexp_extract(
            COLUMNS('^(year|month|cancelled|diverted|distance|taxi_.*|.*_time|.*_delay)$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE) AS '\1'
    FROM flight_records
), finite AS (
    SELECT
        record_id,
        try_cast(round_even(COLUMNS('^(year|month|(?:crs_)?(?:dep|arr)_time)$'), 0) AS INTEGER) AS '\1',
        nullif(nullif(
            COLUMNS('^(cancelled|diverted|distance|taxi_.*|.*elapsed_time|air_time|.*_delay)$'),
            'inf'::DOUBLE), '-inf'::DOUBLE
        ) AS '\1'
    FROM numbers
), texts AS (
    SELECT
        record_id,
        if(
            regexp_full_match(fl_date, ' *(\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d+/\d+/\d{4}( \S+ [AP]M)?) *'),
            try_strptime(
                trim(fl_date, ' '),
                ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y', '%m/%d/%Y %I:%M:%S %p']
            )::DATE,
            NULL
        ) AS fl_date,
        nullif(upper(regexp_replace(
            coalesce(nullif(COLUMNS('^(op_unique_carrier|origin|dest)$'), ''), 'NAN'),
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )), '') AS '\1',
        nullif(op_carrier_fl_num, '') AS op_carrier_fl_num,
        source_file
    FROM flight_records
)
SELECT
    record_id, fl_date, year, month, op_unique_carrier, op_carrier_fl_num, origin, dest,
    crs_dep_time, dep_time, dep_delay, taxi_out, taxi_in, crs_arr_time, arr_time, arr_delay,
    cancelled, diverted, crs_elapsed_time, actual_elapsed_time, air_time, distance,
    carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
    source_file, TIMESTAMPTZ '2025-01-21 00:00:00+00' AS loaded_at
FROM texts
JOIN finite USING (record_id)
