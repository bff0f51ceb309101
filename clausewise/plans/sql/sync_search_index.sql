WITH kept AS (SELECT * FROM contract_elements WHERE confidence_score > 0.5 AND content_text IS NOT NULL), bc AS (SELECT element_id AS chunk_id, any_value(content_text) AS chunk_text, any_value(regexp_extract(path, '[^/]*$')) AS document_name, any_value(page_id) AS page_id, any_value(element_type) AS element_type, any_value(confidence_score) AS confidence_score FROM kept GROUP BY element_id)
SELECT coalesce(b.chunk_id, i.chunk_id) AS chunk_id,
 CASE WHEN i.chunk_id IS NULL THEN 'insert' WHEN b.chunk_id IS NULL THEN 'delete'
      WHEN b.chunk_text IS NOT DISTINCT FROM i.chunk_text AND b.document_name IS NOT DISTINCT FROM i.document_name AND b.page_id IS NOT DISTINCT FROM i.page_id AND b.element_type IS NOT DISTINCT FROM i.element_type AND (b.confidence_score IS NOT DISTINCT FROM i.confidence_score OR (isnan(b.confidence_score) AND isnan(i.confidence_score))) THEN 'keep' ELSE 'update' END AS action,
 b.chunk_text, b.document_name, b.page_id, b.element_type, b.confidence_score
FROM bc b FULL OUTER JOIN index_chunks i ON b.chunk_id = i.chunk_id
