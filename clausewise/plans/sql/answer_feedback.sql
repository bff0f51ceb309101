WITH hits AS (WITH latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY responded_at DESC, response_id DESC) AS rn FROM search_responses) WHERE rn = 1), ok AS (SELECT query_id, json_extract(body, '$.result.data_array') AS arr FROM latest WHERE http_status = 200 AND json_type(try(json_extract(body, '$.result.data_array'))) = 'ARRAY'), hits AS (SELECT query_id, (i + 1)::INTEGER AS rank, json_extract_string(arr, '$[' || i || '][0]') AS chunk_text, json_extract_string(arr, '$[' || i || '][1]') AS document_name, TRY_CAST(json_extract_string(arr, '$[' || i || '][2]') AS INTEGER) AS page_id, json_extract_string(arr, '$[' || i || '][3]') AS element_type, TRY_CAST(json_extract(arr, '$[' || i || '][4]') AS DOUBLE) AS confidence_score, TRY_CAST(json_extract(arr, '$[' || i || '][5]') AS DOUBLE) AS distance FROM (SELECT query_id, arr, unnest(range(json_array_length(arr)::BIGINT)) AS i FROM ok)) SELECT * FROM hits),
latest AS (SELECT *, row_number() OVER (PARTITION BY query_id, rater ORDER BY rated_at DESC, rating_id DESC) AS place FROM answer_ratings WHERE rating BETWEEN 1 AND 5),
counted AS (SELECT * FROM latest WHERE place = 1),
each AS (SELECT 'question_type' AS dimension, lower(trim(question_type)) AS value, query_id, rating FROM counted
 UNION ALL SELECT 'document', document_name, query_id, rating FROM counted JOIN (SELECT DISTINCT query_id, document_name FROM hits) USING (query_id))
SELECT dimension, value, count(DISTINCT query_id)::BIGINT AS questions, count(*)::BIGINT AS ratings, avg(rating)::DOUBLE AS mean_rating FROM each GROUP BY ALL
