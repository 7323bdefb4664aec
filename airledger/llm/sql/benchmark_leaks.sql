WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM benchmark
),
item_shingles AS (
    SELECT item_id, words, shingle, count(*) OVER (PARTITION BY item_id, words) AS item_shingles
    FROM (
        SELECT DISTINCT item_id, words,
            unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM items WHERE len(words) > 0
    )
),
document_shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents),
        (SELECT DISTINCT len(shingle) AS width FROM item_shingles)
)
SELECT doc_id, item_id, count(*) / item_shingles AS containment, count(*) AS shared_shingles,
    item_shingles
FROM document_shingles JOIN item_shingles USING (shingle)
GROUP BY doc_id, item_id, words, item_shingles
HAVING 5 * count(*) >= 4 * item_shingles
