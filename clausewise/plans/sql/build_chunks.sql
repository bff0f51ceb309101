WITH kept AS (SELECT * FROM contract_elements WHERE confidence_score > 0.5 AND content_text IS NOT NULL), bc AS (SELECT element_id AS chunk_id, any_value(content_text) AS chunk_text, any_value(regexp_extract(path, '[^/]*$')) AS document_name, any_value(page_id) AS page_id, any_value(element_type) AS element_type, any_value(confidence_score) AS confidence_score FROM kept GROUP BY element_id) SELECT * FROM bc
