WITH v AS (SELECT DISTINCT element_id, reviewer, replace(trim(lower(label)), ' ', '_') AS label FROM (SELECT DISTINCT * FROM clause_reviews) WHERE label IS NOT NULL),
e AS (SELECT element_id, count(DISTINCT reviewer) AS reviewers, count(DISTINCT label) AS labels FROM v GROUP BY element_id HAVING count(DISTINCT reviewer) >= 2),
l AS (SELECT DISTINCT element_id, label FROM v)
SELECT l.label, count(*)::BIGINT AS reviewed_elements, (count(*) FILTER (WHERE e.labels = 1))::BIGINT AS agreed, (count(*) FILTER (WHERE e.labels = 1)) / count(*) AS agreement FROM l JOIN e USING (element_id) GROUP BY l.label
