WITH kept AS (SELECT * FROM contract_elements WHERE confidence_score > 0.5), firsts AS (SELECT path, contract_type, extracted_fields, row_number() OVER (PARTITION BY path ORDER BY element_idx, element_id) AS rn FROM (SELECT path, element_idx, element_id, extracted_fields.contract_type AS contract_type, extracted_fields FROM kept)), built AS (SELECT k.path, regexp_extract(k.path, '[^/]*$') AS filename, f.contract_type, struct_pack(governing_law := f.extracted_fields.governing_law, party_1_name := f.extracted_fields.party_1_name, party_2_name := f.extracted_fields.party_2_name) AS extracted_fields, k.total_elements, k.avg_confidence FROM (SELECT path, count(*)::BIGINT AS total_elements, avg(confidence_score) AS avg_confidence FROM kept GROUP BY path) k JOIN (SELECT * FROM firsts WHERE rn = 1) f ON k.path IS NOT DISTINCT FROM f.path), svc AS (SELECT DISTINCT * FROM contract_catalog WHERE path IS NOT NULL), own AS (SELECT * FROM built WHERE path IS NOT NULL) SELECT coalesce(s.path, o.path) AS path, CASE WHEN s.path IS NULL THEN 'missing_in_service' WHEN o.path IS NULL THEN 'missing_in_elements' WHEN s.total_elements = o.total_elements AND ((s.avg_confidence IS NULL AND o.avg_confidence IS NULL) OR (NOT isnan(s.avg_confidence) AND NOT isnan(o.avg_confidence) AND abs(s.avg_confidence - o.avg_confidence) <= 1e-6)) THEN 'match' ELSE 'mismatch' END AS status, s.total_elements AS service_total, o.total_elements AS built_total, s.avg_confidence AS service_avg, o.avg_confidence AS built_avg FROM svc s FULL OUTER JOIN own o ON s.path = o.path
