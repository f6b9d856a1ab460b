WITH kept AS (
  SELECT * FROM statuses
  WHERE lang = 'en'
    AND (coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
         OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false)))
SELECT status_id, received_at,
       to_timestamp((epoch_us(created_at) // 15000000 - k) * 15) AS window_start,
       to_timestamp((epoch_us(created_at) // 15000000 - k) * 15 + 60) AS window_end
FROM kept, range(4) r(k)
