WITH clean AS (SELECT element_id, path, regexp_extract(path, '[^/]*$') AS document_name, element_type, content_text, confidence_score, extracted_fields.governing_law AS governing_law, extracted_fields.party_1_name AS party_1_name, extracted_fields.party_2_name AS party_2_name, extracted_fields.contract_type AS contract_type FROM contract_elements WHERE confidence_score > 0.5), roles AS (SELECT party_1_name AS party_name, path, 1 AS role FROM clean WHERE party_1_name IS NOT NULL UNION ALL SELECT party_2_name, path, 2 FROM clean WHERE party_2_name IS NOT NULL) SELECT party_name, (count(DISTINCT path) FILTER (WHERE role = 1))::BIGINT AS as_party_1, (count(DISTINCT path) FILTER (WHERE role = 2))::BIGINT AS as_party_2, count(DISTINCT path)::BIGINT AS contracts FROM roles GROUP BY party_name
