"""riskloom: content-risk analytics on Spark.

Every job is a function from DataFrames (or a table folder) to DataFrames:
ingest raw posts, merge model scores, check data quality, build TF-IDF
features, train and apply a risk classifier, route posts to review actions,
search similar posts, explain moderation decisions and report metrics.
"""

__all__ = ["session"]
