SELECT tw_id, tw_text, tw_class FROM stored_tweets ORDER BY tw_id LIMIT 20
