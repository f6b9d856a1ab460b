WITH kept AS (
  SELECT * FROM statuses
  WHERE lang = 'en'
    AND (coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
         OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false)))
SELECT CAST(floor(epoch_us(created_at) / 1000000) AS BIGINT) AS tw_id, status_id, text FROM kept
QUALIFY row_number() OVER (PARTITION BY floor(epoch_us(created_at) / 1000000) ORDER BY created_at DESC, status_id DESC) = 1
