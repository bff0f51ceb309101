SELECT path, regexp_extract(path, '[^/]*$') AS document_name, count(*)::BIGINT AS matching_clauses, min(page_id)::INTEGER AS first_page FROM contract_elements WHERE confidence_score > 0.5 AND contains(lower(content_text), 'indemnif') GROUP BY path
