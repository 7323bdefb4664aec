-- uses: stg_flights, stg_weather_daily, stg_airports, stg_ingestion_runs
-- uses: dim_date, dim_carrier, dim_airport, fct_flights
-- uses: mart_carrier_reliability, mart_airport_ops, mart_route_performance, mart_weather_impact
WITH checked(model, fields) AS (
    SELECT 'stg_flights', to_json(struct_pack(fl_date, origin, dest, op_unique_carrier))
    FROM stg_flights
    UNION ALL
    SELECT 'stg_weather_daily', to_json(struct_pack(airport_iata, weather_date))
    FROM stg_weather_daily
    UNION ALL
    SELECT 'stg_airports', to_json(struct_pack(iata_code))
    FROM stg_airports
    UNION ALL
    SELECT 'stg_ingestion_runs', to_json(struct_pack(source_name, status, row_count))
    FROM stg_ingestion_runs
    UNION ALL
    SELECT 'dim_date', to_json(struct_pack(date_day))
    FROM dim_date
    UNION ALL
    SELECT 'dim_carrier', to_json(struct_pack(carrier_code))
    FROM dim_carrier
    UNION ALL
    SELECT 'dim_airport', to_json(struct_pack(iata_code))
    FROM dim_airport
    UNION ALL
    SELECT 'fct_flights', to_json(struct_pack(fl_date, carrier_code, origin_airport, dest_airport))
    FROM fct_flights
    UNION ALL
    SELECT 'mart_carrier_reliability', to_json(struct_pack(carrier_code, month_start, flight_count))
    FROM mart_carrier_reliability
    UNION ALL
    SELECT 'mart_airport_ops', to_json(struct_pack(airport_iata, month_start))
    FROM mart_airport_ops
    UNION ALL
    SELECT 'mart_route_performance', to_json(struct_pack(origin_airport, dest_airport))
    FROM mart_route_performance
    UNION ALL
    SELECT 'mart_weather_impact', to_json(struct_pack(weather_bucket))
    FROM mart_weather_impact
), counted AS (
    SELECT model, column_name, fields ->> column_name AS found, count(*) AS n
    FROM (SELECT *, unnest(json_keys(fields)) AS column_name FROM checked)
    GROUP BY ALL
), outcomes AS (
    SELECT model, column_name, 'not_null' AS check_name, if(found IS NULL, n, 0) AS failed FROM counted
    UNION ALL
    SELECT model, column_name, 'unique', if(found IS NOT NULL AND n > 1, 1, 0)
    FROM counted WHERE model = 'stg_airports' OR model LIKE 'dim%'
    UNION ALL
    SELECT model, column_name, 'accepted_values', if(found NOT IN ('ok', 'error'), 1, 0)
    FROM counted WHERE column_name = 'status'
    UNION ALL
    SELECT model, column_name, 'relationships', if(found NOT IN (SELECT carrier_code FROM dim_carrier), n, 0)
    FROM counted WHERE model = 'fct_flights' AND column_name = 'carrier_code'
    UNION ALL
    SELECT model, column_name, 'relationships', if(found NOT IN (SELECT iata_code FROM dim_airport), n, 0)
    FROM counted WHERE model = 'fct_flights' AND column_name LIKE '%airport'
)
SELECT model, column_name, check_name, sum(failed)::BIGINT AS failures, if(failures = 0, 'pass', 'fail') AS status
FROM outcomes
GROUP BY model, column_name, check_name
