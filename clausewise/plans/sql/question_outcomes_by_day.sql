WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY responded_at DESC, response_id DESC) AS rn FROM search_responses) WHERE rn = 1),
j AS (SELECT query_id, http_status, body, response_id, try(json_extract(body, '$.result.data_array')) AS arr, try(json_extract_string(body, '$.message')) AS msg FROM latest),
s AS (SELECT q.query_id, q.query_text, j.response_id, (j.http_status = 200 AND coalesce(json_type(j.arr) = 'ARRAY', false)) AS ok, coalesce(j.msg, j.body) AS err, CASE WHEN json_type(j.arr) = 'ARRAY' THEN json_array_length(j.arr) END AS n FROM questions q LEFT JOIN j USING (query_id)),
st AS (SELECT query_id,
 CASE WHEN query_text IS NULL OR length(query_text) = 0 THEN 'skipped' WHEN response_id IS NULL THEN 'search_error' WHEN NOT ok THEN (CASE WHEN contains(lower(err), 'syncing') OR contains(lower(err), 'not ready') OR contains(lower(err), 'initializing') THEN 'index_syncing' ELSE 'search_error' END) WHEN n = 0 THEN 'no_results' ELSE 'answered' END AS status,
 CASE WHEN NOT (query_text IS NULL OR length(query_text) = 0) AND response_id IS NOT NULL AND NOT ok THEN err END AS error,
 (CASE WHEN NOT (query_text IS NULL OR length(query_text) = 0) AND response_id IS NOT NULL AND ok AND n > 0 THEN n ELSE 0 END)::INTEGER AS n_hits
FROM s)
SELECT CAST(timezone('UTC', q.asked_at) AS DATE) AS day, st.status, count(*)::BIGINT AS questions FROM st JOIN questions q USING (query_id) GROUP BY ALL
