"""moodgauge: keyword sentiment analytics for short public posts on Apache Spark.

The library filters and relays posts, cleans their text, tags tracked keywords,
trains or applies a word-embedding plus logistic-regression sentiment model,
scores posts in batch or with Structured Streaming, stores per-interval counts
and reports each keyword's positive and negative share.  Every job is a
DataFrame plan; Python only builds the plan.
"""

__version__ = "0.1.0"
