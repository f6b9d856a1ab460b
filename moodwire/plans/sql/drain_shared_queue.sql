WITH kept AS (
  SELECT * FROM statuses
  WHERE lang = 'en'
    AND (coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
         OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false))),
p AS (SELECT *, lag(polled_at) OVER (ORDER BY polled_at, poll_id) AS since FROM feed_polls)
SELECT p.poll_id, p.consumer, k.status_id, k.received_at FROM p JOIN kept k
  ON k.received_at <= p.polled_at AND (p.since IS NULL OR k.received_at > p.since)
