SELECT DISTINCT lower(word) AS word FROM stop_words
