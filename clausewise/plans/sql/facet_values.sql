WITH listing AS (SELECT path, avg_confidence, coalesce(filename, regexp_extract(path, '[^/]*$')) AS document_name, coalesce(contract_type, 'Unknown') AS contract_type, coalesce(extracted_fields.governing_law, '-') AS governing_law, coalesce(extracted_fields.party_1_name, '-') AS party_1, coalesce(extracted_fields.party_2_name, '-') AS party_2, total_elements::BIGINT AS clauses, round(avg_confidence * 100, 1) AS confidence_pct, (row_number() OVER (ORDER BY avg_confidence DESC NULLS LAST, path ASC))::INTEGER AS rank FROM contract_catalog), v AS (SELECT DISTINCT 'contract_type' AS facet, contract_type AS value FROM listing UNION SELECT DISTINCT 'governing_law', governing_law FROM listing) SELECT facet, 0 AS position, 'All' AS value FROM (VALUES ('contract_type'), ('governing_law')) t(facet) UNION ALL SELECT facet, (row_number() OVER (PARTITION BY facet ORDER BY value))::INTEGER, value FROM v
