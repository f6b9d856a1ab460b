WITH kept AS (
  SELECT * FROM statuses
  WHERE lang = 'en'
    AND (coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
         OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false)))
SELECT row_number() OVER (ORDER BY created_at, status_id, received_at) AS id, status_id, received_at FROM kept
