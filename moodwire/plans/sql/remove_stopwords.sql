WITH stops AS (SELECT list(DISTINCT lower(word)) AS s FROM stop_words),
ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS w),
t AS (SELECT request_id, CASE WHEN lower(text) = '' THEN ['']
            WHEN rtrim(lower(text), ws.w) = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(rtrim(lower(text), ws.w), '[ \t\n\x0B\f\r]') END AS toks FROM score_requests, ws WHERE text IS NOT NULL),
p AS (SELECT request_id, CAST(unnest(generate_series(1, len(toks))) AS INTEGER) AS position, unnest(toks) AS token FROM t)
SELECT request_id, position, token FROM p, stops WHERE NOT list_contains(stops.s, lower(token))
