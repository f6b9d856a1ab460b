WITH c AS (SELECT tw_id, regexp_replace(tw_text, '\r\n|[\t\n\r\f]', ' ', 'g') AS text, tw_class AS pred FROM stored_tweets)
SELECT tw_id, text, pred, CAST(json_object('id', tw_id, 'text', text, 'pred', pred) AS VARCHAR) AS json FROM c
