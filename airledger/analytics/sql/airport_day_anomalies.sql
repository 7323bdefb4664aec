-- uses: legs
WITH daily AS (
    SELECT origin, fl_date, count(*) AS n, count(*) FILTER (disrupted) AS d FROM legs GROUP BY ALL
), compared AS (
    SELECT t.*, sum(p.n) AS past_n, sum(p.d) AS past_d, past_d / past_n AS rate
    FROM daily t
    JOIN daily p ON p.origin = t.origin AND p.fl_date BETWEEN t.fl_date - 28 AND t.fl_date - 1
    GROUP BY t.origin, t.fl_date, t.n, t.d
)
SELECT
    origin AS airport_iata,
    fl_date,
    n AS flight_count,
    d AS disrupted_flights,
    rate AS baseline_rate,
    (d - n * rate) / sqrt(n * rate * (1 - rate)) AS score
FROM compared
WHERE d >= 2 AND past_n >= 10 AND past_d BETWEEN 1 AND past_n - 1 AND score > 3 + 1e-12
