SELECT tw_id, regexp_replace(tw_text, '\r\n|[\t\n\r\f]', ' ', 'g') AS text FROM stored_tweets
