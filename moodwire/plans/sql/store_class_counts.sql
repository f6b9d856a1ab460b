SELECT tw_class, count(*) AS results, CASE WHEN tw_class = 'Positive' THEN 'primary' ELSE 'danger' END AS tag
FROM stored_tweets GROUP BY tw_class
