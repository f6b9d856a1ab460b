"""moodwire: sentiment analytics for streams of short posts, built on Spark.

The library trains a bag-of-words logistic-regression classifier from
labelled CSV lines, selects posts by language, hashtag and keyword, scores
them in batch or with Structured Streaming, and keeps the results in
stores that support keyed upserts, sliding-window views, incremental feed
reads and JSON export.  Every job is a DataFrame plan; nothing is collected
to the driver except bounded parameters such as the stop-word list.
"""

__all__ = ["config", "schemas"]
