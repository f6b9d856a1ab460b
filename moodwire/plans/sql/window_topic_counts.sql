WITH kept AS (
  SELECT * FROM statuses
  WHERE lang = 'en'
    AND (coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
         OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false))),
m AS (SELECT status_id, (epoch_us(created_at) // 15000000 - k) * 15000000 AS s FROM kept, range(4) r(k))
SELECT to_timestamp(s // 1000000) AS window_start, to_timestamp(s // 1000000 + 60) AS window_end,
       count(*) AS rows, count(DISTINCT status_id) AS posts
FROM m GROUP BY s
