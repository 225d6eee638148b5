"""Token counts of whole texts from the counts of their distinct pre-tokens."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodgauge.llm.shared import STRETCH
from moodgauge.session import stored

# The most frequent pre-tokens, whose counts every task holds, and their bytes at most: 13 MB of text.
COMMON = 200_000
COMMON_BYTES = 64
# Distinct pre-tokens that a task sums up before it passes them on.
HELD = 300_000
# Entries of texts that a task gathers before it passes them on.
ENTRIES = 50_000
# Unicode's white space, as a character class.
SPACE = "\t-\r \x85\xa0  -     　"
_PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_BORDER = re.compile(f"(?<=[^{SPACE}])[{SPACE}]")


def count_tokens(documents: DataFrame, tokenizer: str, common: int = COMMON) -> DataFrame:
    """The number of tokens of every text in ``documents`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row.  A null
    text is empty.  ``tokenizer`` is the path of a file for the tokenizers
    library whose tokens never go on from a word into the white space after
    it, as is the case for byte-level BPE.

    A pre-token is a word with the white space before it.  Each distinct one is
    tokenized once for the whole corpus.  The counts of the most frequent ones
    of up to ``COMMON_BYTES`` bytes, at most ``common``, go to every task, which
    sums them up within each document; each document's frequencies of all others are joined to
    their counts.  No token ids are kept.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(
        texts.select("text").mapInArrow(_frequencies, "piece string, times long")
        .groupBy("piece").agg(F.sum("times").alias("times"))
        .mapInArrow(_piece_counter(tokenizer), "piece string, times long, tokens long"),
        "pre-tokens",
    )
    frequent = most_frequent(counts.where(F.octet_length("piece") <= COMMON_BYTES), common).select("piece", "tokens").toArrow()
    known = documents.sparkSession.sparkContext.broadcast(dict(zip(*(c.to_pylist() for c in frequent.columns), strict=True)))
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.octet_length("text").alias("n_bytes"), "text")
    entries = numbered.mapInArrow(
        lambda batches: _entries(batches, known.value), "row long, doc_id long, n_bytes long, piece string, times long, known long"
    )
    return (
        entries.join(counts.select("piece", "tokens"), "piece", "left").groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"),
             F.sum(F.col("known") + F.col("times") * F.coalesce("tokens", F.lit(0))).alias("n_tokens"))
        .drop("row")
    )


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The pieces above a frequency that at most ``most`` pieces reach.

    The frequency is read from a histogram with eight bars per power of two,
    a few hundred at most, so nothing needs to be sorted.
    """
    bar = F.floor(F.log2("times") * 8)
    least, room = float("inf"), most
    for level, pieces in sorted(counts.groupBy(bar).count().collect(), reverse=True):
        room -= pieces
        if room < 0:
            break
        least = float(level)
    return counts.where(bar >= least)


def pre_tokens(text: str) -> Iterator[list[str]]:
    """A text's pre-tokens, about a million characters at a time."""
    start = 0
    while start < len(text):
        cut = _BORDER.search(text, start + STRETCH)
        end = cut.start() if cut else len(text)
        yield _PIECE.findall(text, start, end)
        start = end


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frequencies of pre-tokens, summed up as far as a task can hold them."""
    times: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            for pieces in pre_tokens(text.as_py()):
                times.update(pieces)
            if len(times) > HELD:
                yield _columns(times, times.values(), names=["piece", "times"])
                times.clear()
    yield _columns(times, times.values(), names=["piece", "times"])


def _piece_counter(tokenizer: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark runs a task per core already, and every thread would hold memory of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_file(tokenizer)
        for batch in batches:
            found = model.encode_batch_fast(batch.column(0).to_pylist(), add_special_tokens=False)
            tokens = pa.array([len(x.ids) for x in found], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, tokens], ["piece", "times", "tokens"])

    return count


def _entries(batches: Iterator[pa.RecordBatch], common: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """For each text an entry with the tokens of its common pre-tokens, and one for each other pre-token."""
    names = ["row", "doc_id", "n_bytes", "piece", "times", "known"]
    found: list[tuple] = []
    for batch in batches:
        for row, doc_id, size, text in zip(*batch.columns, strict=True):
            row, known, rare = row.as_py(), 0, Counter()
            for pieces in pre_tokens(text.as_py()):
                tokens = list(map(common.get, pieces))
                if None in tokens:
                    rare.update([piece for piece, n in zip(pieces, tokens, strict=True) if n is None])
                known += sum(filter(None, tokens))
            # This entry needs no count, as it occurs 0 times; a name of its own spreads such entries over tasks.
            found.append((row, doc_id.as_py(), size.as_py(), str(row), 0, known))
            found += [(row, None, None, piece, times, 0) for piece, times in rare.items()]
            if len(found) > ENTRIES:
                yield _columns(*zip(*found, strict=True), names=names)
                found = []
    if found:
        yield _columns(*zip(*found, strict=True), names=names)


def _columns(*columns, names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string() if name == "piece" else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)
