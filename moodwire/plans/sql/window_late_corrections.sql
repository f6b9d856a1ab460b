WITH kept AS (
  SELECT * FROM statuses
  WHERE lang = 'en'
    AND (coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
         OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false))),
m AS (SELECT received_at, (epoch_us(created_at) // 15000000 - k) * 15000000 AS s FROM kept, range(4) r(k)),
c AS (SELECT s, count(*) FILTER (WHERE epoch_us(received_at) < s + 60000000) AS on_time, count(*) AS final FROM m GROUP BY s)
SELECT to_timestamp(s // 1000000) AS window_start, to_timestamp(s // 1000000 + 60) AS window_end, on_time, final, final - on_time AS late
FROM c WHERE final - on_time > 0
