WITH stops AS (SELECT list(DISTINCT lower(word)) AS s FROM stop_words),
ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS w),
t AS (SELECT request_id, list_filter(CASE WHEN lower(text) = '' THEN ['']
            WHEN rtrim(lower(text), ws.w) = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(rtrim(lower(text), ws.w), '[ \t\n\x0B\f\r]') END, lambda x: NOT list_contains(stops.s, lower(x))) AS terms
      FROM score_requests, ws, stops WHERE text IS NOT NULL)
SELECT request_id, min(request_id) OVER (PARTITION BY terms) AS group_id, count(*) OVER (PARTITION BY terms) AS group_size FROM t
