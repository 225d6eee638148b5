"""Jobs: each function reads the service's tables from a folder and returns a DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet
dataset per table (``feed_posts.parquet``, ``topic_messages.parquet``, ...).
"""
