WITH finite AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
usable AS (
    SELECT * FROM finite WHERE len(vector) = (SELECT len(vector) FROM finite GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
)
SELECT vec_id, (row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id))::INT AS place, neighbour_id, distance
FROM (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_distance(a.vector, b.vector) AS distance
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
)
QUALIFY place <= 15
