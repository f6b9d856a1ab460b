WITH kept AS (
  SELECT * FROM statuses
  WHERE lang = 'en'
    AND (coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
         OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false))),
t AS (SELECT status_id, unnest(list_distinct(list_filter(list_transform(hashtags, lambda h: lower(h)), lambda h: h IS NOT NULL))) AS tag FROM kept)
SELECT tag, count(*) AS rows, count(DISTINCT status_id) AS posts FROM t GROUP BY tag
