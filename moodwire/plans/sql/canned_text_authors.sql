SELECT user_id, text, count(DISTINCT status_id) AS posts, min(created_at) AS first_created, max(created_at) AS last_created
FROM statuses WHERE text IS NOT NULL GROUP BY user_id, text HAVING count(DISTINCT status_id) >= 5
