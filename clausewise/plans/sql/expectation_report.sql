WITH clean AS (SELECT element_id, path, regexp_extract(path, '[^/]*$') AS document_name, element_type, content_text, confidence_score, extracted_fields.governing_law AS governing_law, extracted_fields.party_1_name AS party_1_name, extracted_fields.party_2_name AS party_2_name, extracted_fields.contract_type AS contract_type FROM contract_elements WHERE confidence_score > 0.5) SELECT 'valid_confidence' AS expectation, count(*)::BIGINT AS rows_checked, (count(*) FILTER (WHERE NOT coalesce(confidence_score BETWEEN 0 AND 1, false)))::BIGINT AS violations FROM clean UNION ALL SELECT 'non_null_content', count(*)::BIGINT, (count(*) FILTER (WHERE content_text IS NULL))::BIGINT FROM clean
