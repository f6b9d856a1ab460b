SELECT tw_id, tw_class, CASE WHEN tw_class = 'Positive' THEN 'primary' ELSE 'danger' END AS tag FROM stored_tweets
