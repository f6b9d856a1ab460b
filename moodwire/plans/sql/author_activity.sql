WITH kept AS (
  SELECT * FROM statuses
  WHERE lang = 'en'
    AND (coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
         OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false))),
a AS (SELECT user_id, count(*) AS rows, count(DISTINCT status_id) AS posts, min(created_at) AS first_created,
             max(created_at) AS last_created FROM kept GROUP BY user_id)
SELECT *, rows / sum(rows) OVER () AS share FROM a
