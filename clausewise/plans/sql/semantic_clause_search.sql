WITH c AS (SELECT i.*, v.embedding::DOUBLE[] AS v FROM index_chunks i JOIN chunk_vectors v USING (chunk_id)
  WHERE v.embedding IS NOT NULL AND list_count(v.embedding) = len(v.embedding) AND len(list_filter(v.embedding, lambda x: NOT isfinite(x))) = 0),
q AS (SELECT q.query_id, coalesce(q.num_results, 5) AS k, v.embedding::DOUBLE[] AS v FROM questions q JOIN question_vectors v USING (query_id)
  WHERE q.query_text <> '' AND v.embedding IS NOT NULL AND list_count(v.embedding) = len(v.embedding) AND len(list_filter(v.embedding, lambda x: NOT isfinite(x))) = 0),
s AS (SELECT q.query_id, q.k, c.*, CASE WHEN list_dot_product(q.v, q.v) = 0 OR list_dot_product(c.v, c.v) = 0 THEN 0.0 ELSE round(list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))), 6) END AS score
  FROM q JOIN c ON len(q.v) = len(c.v)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id) AS rank FROM s)
SELECT query_id, rank::INTEGER AS rank, chunk_id, score, chunk_text, document_name, page_id, element_type, confidence_score FROM r WHERE rank <= k
