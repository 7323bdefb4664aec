-- uses: legs
WITH RECURSIVE routes AS (
    SELECT origin, dest, count(*) / sum(count(*)) OVER (PARTITION BY origin) AS share
    FROM legs
    WHERE flown AND origin <> dest
    GROUP BY origin, dest
), nodes AS (
    SELECT code, count(*) OVER () AS n FROM (SELECT DISTINCT unnest([origin, dest]) AS code FROM routes)
), scores AS (
    SELECT 0 AS step, code, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT
        step + 1, code, n,
        0.15 / n + 0.85 * (
            coalesce(received, 0)
            + sum(if(code IN (SELECT origin FROM routes), 0, score)) OVER () / n
        )
    FROM scores
    LEFT JOIN (
        SELECT dest, sum(score * share) AS received FROM scores JOIN routes ON origin = code GROUP BY dest
    ) ON dest = code
    WHERE step < 20
)
SELECT code AS airport_iata, score FROM scores WHERE step = 20
