WITH stops AS (SELECT list(DISTINCT lower(word)) AS s FROM stop_words),
ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS w)
SELECT status_id, received_at, text FROM statuses, ws
WHERE lang = 'en' AND text IS NOT NULL
  AND list_contains(CASE WHEN lower(text) = '' THEN ['']
            WHEN rtrim(lower(text), ws.w) = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(rtrim(lower(text), ws.w), '[ \t\n\x0B\f\r]') END, 'trump')
  AND NOT list_contains(string_split(lower(text), ' '), 'trump')
