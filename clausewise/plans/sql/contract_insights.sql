WITH clean AS (SELECT element_id, path, regexp_extract(path, '[^/]*$') AS document_name, element_type, content_text, confidence_score, extracted_fields.governing_law AS governing_law, extracted_fields.party_1_name AS party_1_name, extracted_fields.party_2_name AS party_2_name, extracted_fields.contract_type AS contract_type FROM contract_elements WHERE confidence_score > 0.5), insights AS (SELECT document_name, governing_law, party_1_name, party_2_name, contract_type, count(*)::BIGINT AS total_clauses, avg(confidence_score) AS avg_confidence, coalesce(list_sort(list(element_type) FILTER (WHERE element_type IS NOT NULL)), []::VARCHAR[]) AS clause_types, max(length(content_text))::INTEGER AS longest_clause_chars, CASE WHEN avg(confidence_score) < 0.7 THEN 'HIGH' WHEN avg(confidence_score) < 0.85 THEN 'MEDIUM' ELSE 'LOW' END AS risk_score FROM clean GROUP BY ALL) SELECT * FROM insights
