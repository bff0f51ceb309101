WITH listing AS (SELECT path, avg_confidence, coalesce(filename, regexp_extract(path, '[^/]*$')) AS document_name, coalesce(contract_type, 'Unknown') AS contract_type, coalesce(extracted_fields.governing_law, '-') AS governing_law, coalesce(extracted_fields.party_1_name, '-') AS party_1, coalesce(extracted_fields.party_2_name, '-') AS party_2, total_elements::BIGINT AS clauses, round(avg_confidence * 100, 1) AS confidence_pct, (row_number() OVER (ORDER BY avg_confidence DESC NULLS LAST, path ASC))::INTEGER AS rank FROM contract_catalog) SELECT rank, document_name, contract_type, governing_law, party_1, party_2, clauses, confidence_pct FROM listing WHERE contract_type = 'Service Agreement' AND governing_law = 'New York'
