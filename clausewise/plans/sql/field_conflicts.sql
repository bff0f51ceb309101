WITH clean AS (SELECT element_id, path, regexp_extract(path, '[^/]*$') AS document_name, element_type, content_text, confidence_score, extracted_fields.governing_law AS governing_law, extracted_fields.party_1_name AS party_1_name, extracted_fields.party_2_name AS party_2_name, extracted_fields.contract_type AS contract_type FROM contract_elements WHERE confidence_score > 0.5), pairs AS (SELECT path, 'governing_law' AS field, governing_law AS value FROM clean UNION ALL SELECT path, 'party_1_name', party_1_name FROM clean UNION ALL SELECT path, 'party_2_name', party_2_name FROM clean UNION ALL SELECT path, 'contract_type', contract_type FROM clean) SELECT * FROM (SELECT path, field, (count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_values FROM pairs GROUP BY path, field) WHERE n_values > 1
