WITH ct AS (SELECT chunk_id, ((('0x' || substr(md5(tok), 1, 8))::BIGINT) % 1048576)::INTEGER AS bucket, count(*)::INTEGER AS tf FROM (SELECT chunk_id, unnest(regexp_extract_all(lower(chunk_text), '[\p{L}\p{N}]+')) AS tok FROM index_chunks) WHERE tok NOT IN ('a','an','and','are','as','by','for','in','is','it','of','on','that','the','this','to','was','with') GROUP BY ALL),
n AS (SELECT count(*) AS n FROM index_chunks),
idf AS (SELECT bucket, ln((max(n.n) + 1.0) / (count(*) + 1.0)) + 1 AS idf FROM ct, n GROUP BY bucket),
cw AS (SELECT chunk_id, bucket, tf * idf AS w FROM ct JOIN idf USING (bucket)),
cn AS (SELECT chunk_id, sqrt(sum(w * w)) AS nrm FROM cw GROUP BY chunk_id),
q AS (SELECT query_id, coalesce(num_results, 5) AS k, query_text FROM questions WHERE query_text IS NOT NULL AND length(query_text) > 0 AND coalesce(num_results, 5) >= 1),
qt AS (SELECT query_id, ((('0x' || substr(md5(tok), 1, 8))::BIGINT) % 1048576)::INTEGER AS bucket, count(*) AS tf FROM (SELECT query_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS tok FROM q) WHERE tok NOT IN ('a','an','and','are','as','by','for','in','is','it','of','on','that','the','this','to','was','with') GROUP BY ALL),
qw AS (SELECT query_id, bucket, tf * idf AS w FROM qt JOIN idf USING (bucket)),
qn AS (SELECT query_id, sqrt(sum(w * w)) AS nrm FROM qw GROUP BY query_id),
dot AS (SELECT qw.query_id, cw.chunk_id, sum(qw.w * cw.w) AS d FROM qw JOIN cw USING (bucket) GROUP BY ALL),
pairs AS (SELECT q.query_id, q.k, c.chunk_id, coalesce(round(dot.d / (qn.nrm * cn.nrm), 6), 0.0) AS score FROM q CROSS JOIN index_chunks c LEFT JOIN dot ON dot.query_id = q.query_id AND dot.chunk_id = c.chunk_id LEFT JOIN qn ON qn.query_id = q.query_id LEFT JOIN cn ON cn.chunk_id = c.chunk_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id) AS rank FROM pairs)
, st AS (SELECT query_id, rank::INTEGER AS rank, chunk_id, score FROM ranked WHERE rank <= k),
hits AS (SELECT st.query_id, st.rank, i.document_name, i.chunk_text FROM st JOIN index_chunks i USING (chunk_id)),
docs AS (SELECT query_id, coalesce(document_name, 'None') AS doc, min(rank) AS r, arg_min(coalesce(chunk_text, 'None'), rank) AS txt FROM hits GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY r) AS n FROM docs),
ans AS (SELECT query_id, string_agg(n || '. ' || doc || ': "' || txt || '" [Source ' || r || ']', chr(10) ORDER BY r) || chr(10) || count(*) || ' contract(s) matched.' AS answer FROM numbered GROUP BY query_id),
cnt AS (SELECT query_id, count(*) AS n FROM hits GROUP BY query_id)
SELECT qq.query_id,
 CASE WHEN qq.query_text IS NULL OR length(qq.query_text) = 0 THEN 'skipped' WHEN coalesce(cnt.n, 0) = 0 THEN 'no_results' ELSE 'answered' END AS status,
 (CASE WHEN qq.query_text IS NULL OR length(qq.query_text) = 0 THEN 0 ELSE coalesce(cnt.n, 0) END)::INTEGER AS n_hits,
 ans.answer
FROM questions qq LEFT JOIN cnt USING (query_id) LEFT JOIN ans USING (query_id)
