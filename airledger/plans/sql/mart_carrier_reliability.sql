-- uses: legs
SELECT
    carrier_code,
    month_start,
    count(*) AS flight_count,
    sum(is_cancelled)::BIGINT AS cancelled_flights,
    avg(is_cancelled) AS cancel_rate,
    avg(flown_arr_delay) AS avg_arr_delay_min,
    avg(flown_on_time) AS on_time_rate
FROM legs
GROUP BY ALL
