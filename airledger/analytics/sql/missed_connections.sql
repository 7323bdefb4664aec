-- uses: legs
SELECT
    i.dest AS airport_iata,
    i.carrier_code,
    i.month_start,
    count(*) AS connection_count,
    count(*) FILTER (
        i.cancelled = 1 OR date_diff('minute', i.arrives, o.departs) - coalesce(i.arr_delay, 0) < 30
    ) AS missed_count
FROM legs i
JOIN legs o
    ON o.origin = i.dest
    AND o.carrier_code = i.carrier_code
    AND o.departs BETWEEN i.arrives + to_minutes(45) AND i.arrives + to_minutes(180)
GROUP BY ALL
