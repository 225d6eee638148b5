"""Near-duplicate documents by SimHash fingerprints and pivot distances."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.components import connected_components
from moodgauge.llm.shared import word_stretches
from moodgauge.session import stored

HASH_SEED = 42
PIVOTS = 16


def simhash_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or by a chain.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id of the group, for every row of ``documents``
    (``doc_id``, ``text``; other columns are ignored).  A document stays if its
    doc_id is its component_id.  Null, empty and blank texts have fingerprint
    zero and so form one group.  Repeated rows give repeated results; rows that
    share a doc_id count as linked.  A row without doc_id has a fingerprint and
    the group of its fingerprint, which is null if no row there has a doc_id.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_bits))
    named = stored(
        distinct.join(groups, distinct.doc_id == groups.node, "left")
        .select("bits", F.coalesce("component", "doc_id").alias("component_id")),
        "fingerprint-groups",
    ).hint("merge")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and the 64-bit SimHash ``bits`` of each whole text."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        apply, "doc_id long, bits long"
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's word shingles; a signed integer."""
    ones, total, words = np.zeros(64, np.int64), 0, []
    for more in word_stretches(text.lower()):
        words += more
        if len(words) >= shingle_words:
            hashes = shingle_hashes(words, shingle_words)
            ones, total = ones + set_bits(hashes), total + len(hashes)
            words = words[len(words) - shingle_words + 1 :]
    if words and not total:
        ones, total = set_bits(shingle_hashes(words, len(words))), 1
    return int(np.packbits(ones * 2 > total).view(">i8")[0])


def shingle_hashes(words: list[bytes], count: int) -> list[int]:
    """XXH64 of each run of ``count`` words, joined by a space."""
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    return [xxhash.xxh64_intdigest(joined[i : j - 1], HASH_SEED) for i, j in zip(ends, ends[count:], strict=False)]


def set_bits(hashes: list[int]) -> np.ndarray:
    """How many of the hashes have each bit set, from the highest bit down."""
    return np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of doc_ids whose fingerprints differ in at most ``max_bits`` bits.

    Each fingerprint's distances to the pivots, fixed reference fingerprints,
    are computed once.  Two fingerprints can't be closer than their distances
    to any pivot differ, so a pair is discarded on its largest difference, and
    only survivors are compared bit by bit.  The pairs themselves come from an
    equality join: cut into ``max_bits + 2`` blocks, close fingerprints agree
    in at least two whole blocks.  Both sides are sorted, never broadcast: they
    are much larger than the table they come from, by which Spark would judge.
    """
    seeds = [int(np.uint64(xxhash.xxh64_intdigest(bytes([i]), HASH_SEED)).astype(np.int64)) for i in range(PIVOTS)]
    table = distinct.select("doc_id", "bits", *(_packed(seeds[i : i + 8]).alias(f"pivots{i // 8}") for i in range(0, PIVOTS, 8)))
    edges = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [(1 << j) - (1 << i) for i, j in zip(edges, edges[1:], strict=False)]
    both = [int(np.uint64(p | q).astype(np.int64)) for p, q in combinations(masks, 2)]
    blocks = table.select("*", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in both))).alias("blocks", "value")).hint("merge")
    x, y = blocks.alias("x"), blocks.alias("y")
    near = [
        F.abs(_lane(f"x.pivots{i // 8}", i % 8) - _lane(f"y.pivots{i // 8}", i % 8)) <= max_bits for i in range(PIVOTS)
    ]
    survives = near[0]
    for condition in near[1:]:
        survives = survives & condition
    return (
        x.join(
            y,
            (F.col("x.blocks") == F.col("y.blocks")) & (F.col("x.value") == F.col("y.value"))
            & (F.col("x.bits") < F.col("y.bits")) & survives
            & (F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits"))) <= max_bits),
        )
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    )


def _packed(pivots: list[int]) -> Column:
    """Distances to up to eight pivots, a byte each, in one integer."""
    packed = F.lit(0).cast("long")
    for i, pivot in enumerate(pivots):
        packed = packed.bitwiseOR(F.shiftleft(F.bit_count(F.col("bits").bitwiseXOR(F.lit(pivot))).cast("long"), 8 * i))
    return packed


def _lane(packed: str, i: int) -> Column:
    return F.shiftright(F.col(packed), 8 * i).bitwiseAND(F.lit(255))
