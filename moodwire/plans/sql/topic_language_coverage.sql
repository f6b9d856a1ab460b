SELECT lang, count(*) AS rows, count(DISTINCT status_id) AS posts, coalesce(lang = 'en', false) AS kept
FROM statuses
WHERE coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
   OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false)
GROUP BY lang
