-- uses: legs, stg_airports
SELECT
    grouping(carrier, state, period)::INTEGER AS grouping_level,
    coalesce(carrier, 'ALL') AS carrier_code,
    coalesce(state, 'ALL') AS origin_state,
    coalesce(period, 'ALL') AS year_month,
    count(*) AS flight_count,
    avg(is_cancelled) AS cancel_rate,
    avg(flown_arr_delay) AS avg_arr_delay_min,
    avg(flown_on_time) AS on_time_rate
FROM (
    SELECT
        carrier_code AS carrier,
        coalesce((SELECT min(state) FROM stg_airports WHERE iata_code = origin), 'unknown') AS state,
        strftime(fl_date, '%Y-%m') AS period,
        is_cancelled, flown_arr_delay, flown_on_time
    FROM legs
)
GROUP BY CUBE (carrier, state, period)
HAVING count(*) > 0
