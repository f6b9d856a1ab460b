SELECT status_id, created_at, received_at, user_id, lang, text, hashtags, retweet_of
FROM statuses QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_at) = 1
