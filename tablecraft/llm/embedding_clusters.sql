WITH RECURSIVE points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT) AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
), components AS MATERIALIZED (
    SELECT row_no, generate_subscripts(point, 1) AS dimension, unnest(point) AS value FROM points
), seeds AS (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id), point) - 1 AS cluster, point
    FROM points QUALIFY cluster < 16
), centroids(round_no, cluster, dimension, centre) AS (
    SELECT 0, cluster, generate_subscripts(point, 1), unnest(point) FROM seeds
    UNION ALL
    SELECT round_no + 1, cluster, dimension, coalesce(mean, centre)
    FROM centroids
    LEFT JOIN (
        SELECT cluster, dimension, floor(sum(value) / count(*))::BIGINT AS mean
        FROM components
        JOIN (SELECT row_no, cluster FROM components JOIN centroids USING (dimension)
              GROUP BY row_no, cluster
              QUALIFY row_number() OVER (
                  PARTITION BY row_no ORDER BY sum((value - centre) * (value - centre)), cluster
              ) = 1) USING (row_no)
        GROUP BY cluster, dimension
    ) USING (cluster, dimension)
    WHERE round_no < 3
), assigned AS (
    SELECT row_no, cluster, sum((value - centre) * (value - centre)) AS distance,
           sha256(string_agg(centre, ',' ORDER BY dimension)) AS centroid_sha256
    FROM components JOIN centroids USING (dimension)
    WHERE round_no = 3
    GROUP BY row_no, cluster
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster::INTEGER AS cluster, distance::BIGINT AS distance,
       (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM points JOIN assigned USING (row_no)
