WITH RECURSIVE points AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
),
centroids(step, cluster, centroid) AS (
    (SELECT 0, (row_number() OVER (ORDER BY sha256('2:' || vec_id)) - 1)::INT AS cluster, point
     FROM points QUALIFY cluster < 40)
    UNION ALL
    (WITH nearest AS (
        SELECT cluster, point
        FROM points, centroids
        QUALIFY row_number() OVER (
            PARTITION BY vec_id ORDER BY list_sum([(z[1] - z[2]) * (z[1] - z[2]) FOR z IN list_zip(point, centroid)]), cluster
        ) = 1
    ),
    means AS (
        SELECT cluster, dimension, floor(sum(point[dimension]) / count(*))::BIGINT AS mean
        FROM nearest, range(1, 65) AS dimensions(dimension)
        GROUP BY ALL
    ),
    moved AS (SELECT cluster, list(mean ORDER BY dimension) AS place FROM means GROUP BY cluster)
    SELECT step + 1, cluster, coalesce(place, centroid) FROM centroids LEFT JOIN moved USING (cluster) WHERE step < 5)
),
members AS (
    SELECT vec_id, cluster, centroid,
        list_sum([(z[1] - z[2]) * (z[1] - z[2]) FOR z IN list_zip(point, centroid)])::BIGINT AS distance
    FROM points, centroids
    WHERE step = 5
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance,
    sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
    sum(distance) OVER ()::BIGINT AS inertia,
    sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members
