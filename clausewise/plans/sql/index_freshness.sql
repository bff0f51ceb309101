WITH kept AS (SELECT * FROM contract_elements WHERE confidence_score > 0.5 AND content_text IS NOT NULL),
src AS (SELECT element_id, any_value(content_text) AS s_text, any_value(regexp_extract(path, '[^/]*$')) AS s_doc, max(extracted_at) AS extracted_at FROM kept GROUP BY element_id),
j AS (SELECT s.*, i.chunk_id, i.chunk_text AS i_text, i.document_name AS i_doc, i.indexed_at FROM src s FULL OUTER JOIN index_chunks i ON s.element_id = i.chunk_id)
SELECT coalesce(s_doc, i_doc) AS document_name,
 (count(*) FILTER (WHERE element_id IS NOT NULL))::BIGINT AS source_chunks,
 (count(*) FILTER (WHERE element_id IS NOT NULL AND chunk_id IS NOT NULL AND s_text IS NOT DISTINCT FROM i_text))::BIGINT AS current,
 (count(*) FILTER (WHERE element_id IS NOT NULL AND chunk_id IS NOT NULL AND s_text IS DISTINCT FROM i_text))::BIGINT AS stale,
 (count(*) FILTER (WHERE element_id IS NOT NULL AND chunk_id IS NULL))::BIGINT AS missing,
 (count(*) FILTER (WHERE element_id IS NULL AND chunk_id IS NOT NULL))::BIGINT AS orphaned,
 max(CASE WHEN element_id IS NOT NULL AND chunk_id IS NOT NULL THEN epoch_us(indexed_at) - epoch_us(extracted_at) END) / 1000000.0 AS max_lag_seconds
FROM j GROUP BY ALL
