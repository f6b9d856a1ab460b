WITH kept AS (
  SELECT * FROM statuses
  WHERE lang = 'en'
    AND (coalesce(list_contains(list_transform(hashtags, lambda h: lower(h)), 'usa'), false)
         OR coalesce(list_contains(string_split(lower(text), ' '), 'trump'), false))),
p AS (SELECT *, lag(polled_at) OVER (PARTITION BY consumer ORDER BY polled_at, poll_id) AS since FROM feed_polls),
b AS (SELECT p.poll_id, p.consumer, count(k.status_id) AS batch FROM p LEFT JOIN kept k
        ON k.received_at <= p.polled_at AND (p.since IS NULL OR k.received_at > p.since)
      GROUP BY p.poll_id, p.consumer)
SELECT consumer, count(*) AS polls, sum(batch) AS delivered, count(*) FILTER (WHERE batch = 0) AS empty_polls,
       max(batch) AS max_batch FROM b GROUP BY consumer
