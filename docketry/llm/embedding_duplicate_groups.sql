-- What queries.embedding_duplicate_groups returns if it misses no link, by trying every pair.
WITH RECURSIVE
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
    WHERE CASE WHEN len(x.vector) = len(y.vector)
        THEN list_cosine_similarity(x.vector, y.vector) >= 0.9 END),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings WHERE vec_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, other FROM reached JOIN links ON a = vec_id)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
