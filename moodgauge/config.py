"""Defaults shared by every job.

These are the service's standard settings; every job takes them as
arguments as well.
"""

# Tracked keywords in report order.
KEYWORDS = ("maga", "dictator", "impeach", "drain", "swamp", "comey")

# Feed language the relay keeps.
LANGUAGE = "en"

# Relay cadence: one ingest cycle every 120 s, at most 4,000 posts per cycle.
INGEST_INTERVAL_SECONDS = 120
INGEST_CAP = 4000

# Scoring cadence: one count row per keyword and class every 60 s.
SCORING_INTERVAL_SECONDS = 60

# Word2Vec settings (3 dimensions, every token kept) and a fixed seed.
EMBEDDING_SIZE = 3
EMBEDDING_MIN_COUNT = 0
EMBEDDING_SEED = 42
# Tasks that train the embedding, each on a part of the corpus; their vectors
# are merged.  Raise it with the corpus.  Only with a single task does a fit with
# the same seed repeat exactly, as tasks on one machine update shared vectors.
EMBEDDING_PARTITIONS = 4

# Logistic-regression settings.
CLASSIFIER_MAX_ITER = 1000
CLASSIFIER_REG_PARAM = 0.001
CLASSIFIER_ELASTIC_NET = 0.0001
CLASSIFIER_THRESHOLD = 0.5

# Characters the text cleaner deletes (not replaced by a space), in this order:
# . ( ) ! | ? ; " / , ~ { } - `
DELETED_PUNCTUATION = '.()!|?;"/,~{}-`'

# Token prefixes the cleaner drops: mentions, links, quote-led tokens, HTML
# entities and repost markers.
DROPPED_TOKEN_PREFIXES = ("@", "http", '"', "&", "rt")

# Python's str.isspace() set, as a Java regex character class body:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.  The zero-width space is not in it.
WHITESPACE_CLASS = (
    "\\t-\\r\\x1c-\\x20\\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000"
)

# Stored count batches, and merged runs of a level, that are merged into one.
MERGE_EVERY = 20
