"""Structured Streaming jobs: relay, scoring stream and stream-side analytics.

Every stream writes through ``foreachBatch`` into folders partitioned by the
stream's id and the batch id.  Each write replaces only its own batch's
partition, so a batch replayed after a failure overwrites its earlier output
instead of adding to it, and a stream started with a new checkpoint (new id)
never touches the history of earlier streams.
"""
