WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a, usable b
    WHERE a.vec_id != b.vec_id
        AND CASE WHEN len(a.vector) = len(b.vector)
            THEN list_cosine_similarity(a.vector, b.vector) >= 0.9 END
),
reached (vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other_id FROM reached JOIN links ON links.vec_id = reached.other_id
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other_id) AS component_id,
    vec_id = min(other_id) AS kept
FROM reached
GROUP BY vec_id
