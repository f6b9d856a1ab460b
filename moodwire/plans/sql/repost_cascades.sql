WITH RECURSIVE posts AS (
  SELECT status_id, arg_min(user_id, received_at) AS user_id, arg_min(created_at, received_at) AS created_at,
         arg_min({'of': retweet_of}, received_at).of AS retweet_of
  FROM statuses GROUP BY status_id),
spread AS (
  SELECT status_id AS origin_id, status_id, 0 AS depth, user_id, created_at FROM posts
  WHERE retweet_of IS NULL OR retweet_of NOT IN (SELECT status_id FROM posts)
  UNION ALL
  SELECT s.origin_id, p.status_id, s.depth + 1, p.user_id, p.created_at
  FROM spread s JOIN posts p ON p.retweet_of = s.status_id)
SELECT s.origin_id, any_value(o.user_id) AS user_id, count(*) AS reposts, max(s.depth) AS depth,
       count(DISTINCT s.user_id) AS authors, max(s.created_at) AS last_created
FROM spread s JOIN posts o ON o.status_id = s.origin_id
WHERE s.depth > 0 GROUP BY s.origin_id
