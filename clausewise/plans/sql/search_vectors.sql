WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL AND list_count(embedding) = len(embedding)),
q AS (SELECT * FROM e WHERE vec_id < 4), c AS (SELECT * FROM e WHERE vec_id >= 4),
s AS (SELECT q.vec_id AS query_vec_id, c.vec_id, CASE WHEN list_dot_product(q.v, q.v) = 0 OR list_dot_product(c.v, c.v) = 0 THEN 0.0 ELSE list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) END AS score FROM q JOIN c ON len(q.v) = len(c.v)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_vec_id ORDER BY score DESC, vec_id) AS rank FROM s)
SELECT query_vec_id, rank::INTEGER AS rank, vec_id, score FROM r WHERE rank <= 5
