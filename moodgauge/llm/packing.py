"""Packing tokenized documents into training sequences with a controlled mixture of sources."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.llm.shared import running_total, uniform
from moodgauge.llm.tokens import WordTokenizer
from moodgauge.session import stored

LENGTH = 4096
END_ID = 2
# Sequences of a window, in which every source has its turn.
WINDOW_SEQUENCES = 64
# Bytes of texts tokenized at once, or else a single text.
TEXT_BYTES = 1 << 24


def pack_documents(
    documents: DataFrame, tokenizer: str, rates: Mapping[str, float] | None = None,
    length: int = LENGTH, end_id: int = END_ID, window_sequences: int = WINDOW_SEQUENCES,
) -> DataFrame:
    """Pack all tokens of all documents into sequences of at most ``length`` tokens.

    Returns a row per piece of a document: ``doc_id``, ``start`` (its
    document's tokens before it), ``length``, ``ids`` (little-endian 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).
    A document is its text's tokens and then ``end_id``; a null text is empty.
    Repeated rows are packed as often as they occur.  Null is a source of its own.

    Documents queue up by source, in an order drawn by hash.  Each window of
    about ``window_sequences`` sequences serves every queue in turn with its
    quantum of tokens, which is in proportion to the queue's tokens times its
    rate (``rates`` by source, else 1).  A document goes whole into the window
    in which its turn begins; what it takes over the quantum its queue lacks in
    the next windows, so a source's share of all tokens so far is never more
    than a document off its target, until a queue with a higher rate runs dry.
    The windows are laid end to end and cut into sequences, so only the last
    sequence is short, and a document is cut at the borders of sequences only.
    """
    tokens = stored(tokenized(documents, tokenizer, end_id).withColumn("row", F.monotonically_increasing_id()), "tokens")
    queued = running_total(tokens.select("row", "queue", "tokens", uniform("row").alias("place")), "queue", "place", "tokens", ["row"])
    rate = F.lit(1.0)
    for source, value in (rates or {}).items():
        rate = F.when(F.col("queue") == f"={source}", float(value)).otherwise(rate)
    everything = Window.partitionBy()
    quanta = (
        tokens.groupBy("queue").agg(F.sum("tokens").alias("total"), (F.sum("tokens") * F.first(rate)).alias("weight"))
        .select("queue", "total", (F.col("weight") / F.sum("weight").over(everything) * window_sequences * length).alias("quantum"))
        .select("queue", "quantum", (F.max(F.col("total") / F.col("quantum")).over(everything) + 1).alias("windows"))
    )
    # A document's turn begins in the window that serves its first token.
    turns = stored(
        queued.join(stored(quanta, "quanta"), "queue").select(
            "row", "tokens", "queue", "before", F.floor(F.col("before") / F.col("quantum")).alias("window"), "windows"
        ).select("row", "tokens", "queue", "before", "window", (F.col("window") / F.col("windows")).alias("place"), F.lit(0).alias("all")),
        "turns",
    )
    placed = running_total(turns.withColumnRenamed("before", "turn"), "all", "place", "tokens", ["window", "queue", "turn"])
    first, end = F.col("before"), F.col("before") + F.col("tokens")
    sequence = F.explode(F.sequence(F.floor(first / length), F.floor((end - 1) / length)))
    start = F.greatest(first, F.col("sequence_id") * length)
    return (
        tokens.select("row", "doc_id", "ids", F.col("tokens").alias("doc_tokens"), "width").join(placed.select("row", "tokens", "before"), "row")
        .withColumn("sequence_id", sequence)
        .select("doc_id", (start - first).alias("start"), (F.least(end, (F.col("sequence_id") + 1) * length) - start).alias("length"),
                "doc_tokens", "sequence_id", (start % length).alias("offset"), "ids", "width")
        .withColumn("ids", F.substring("ids", (F.col("start") * F.col("width") + 1).cast("int"), (F.col("length") * F.col("width")).cast("int")))
        .select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "width")
    )


def tokenized(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, ``queue``, ``tokens``, their ``ids`` and the ``width`` in bytes of an id, for each document."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        end, width = np.array([end_id], words.kind).tobytes(), words.kind.itemsize
        for batch in batches:
            ends, start = np.cumsum(pc.fill_null(pc.binary_length(batch.column(2)), 0).to_numpy(), dtype=np.int64), 0
            while start < len(batch):
                most = TEXT_BYTES + (ends[start - 1] if start else 0)
                rows = batch.slice(start, max(1, int(np.searchsorted(ends, most, "right")) - start))
                start += len(rows)
                ids = pc.binary_join_element_wise(words.encode(rows.column(2)), end, b"")
                sizes = pa.array(pc.binary_length(ids).to_numpy() // width, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), sizes, ids, pa.array(np.full(len(ids), width, np.int32))],
                    ["doc_id", "queue", "tokens", "ids", "width"],
                )

    queue = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), queue.alias("queue"), F.col("text").cast("binary")).mapInArrow(
        apply, "doc_id long, queue string, tokens long, ids binary, width int"
    )
