WITH ct AS (SELECT chunk_id, ((('0x' || substr(md5(tok), 1, 8))::BIGINT) % 1048576)::INTEGER AS bucket, count(*)::INTEGER AS tf FROM (SELECT chunk_id, unnest(regexp_extract_all(lower(chunk_text), '[\p{L}\p{N}]+')) AS tok FROM index_chunks) WHERE tok NOT IN ('a','an','and','are','as','by','for','in','is','it','of','on','that','the','this','to','was','with') GROUP BY ALL) SELECT * FROM ct
