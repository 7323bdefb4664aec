-- uses: stg_flights
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT date_trunc('month', fl_date)::DATE AS month_start, origin, dest,
        round_even(
            (crs_arr_time // 100 * 60 + crs_arr_time % 100
                - crs_dep_time // 100 * 60 - crs_dep_time % 100 - crs_elapsed_time) / 60, 0
        )::BIGINT AS shift
    FROM stg_flights
    WHERE origin != dest AND crs_elapsed_time > 0
        AND crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
        AND crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60
),
links AS MATERIALIZED (
    SELECT month_start, origin AS nearer, dest AS airport_iata, shift FROM usable
    UNION ALL
    SELECT month_start, dest, origin, -shift FROM usable
),
known (month_start, airport_iata, hops, offset_hours, agreement) USING KEY (month_start, airport_iata) AS (
    SELECT DISTINCT month_start, airport_iata, 0, 0, 1::DOUBLE
    FROM links
    WHERE airport_iata = (SELECT origin FROM usable GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
    UNION
    SELECT month_start, airport_iata, hops, first(proposal ORDER BY votes DESC, proposal)::INTEGER,
        max(votes) / sum(votes)
    FROM (
        SELECT l.month_start, l.airport_iata, k.hops + 1 AS hops,
            ((k.offset_hours + l.shift + 12) % 24 + 24) % 24 - 12 AS proposal, count(*) AS votes
        FROM links l
        JOIN known k ON k.month_start = l.month_start AND k.airport_iata = l.nearer
        ANTI JOIN recurring.known r ON r.month_start = l.month_start AND r.airport_iata = l.airport_iata
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT month_start, airport_iata, hops, offset_hours, agreement
FROM (SELECT DISTINCT month_start, airport_iata FROM links)
LEFT JOIN known USING (month_start, airport_iata)
