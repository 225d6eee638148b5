"""Passages that repeat within or across documents, by a hash-compared suffix sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodgauge.session import stored

# Bytes of a string that must not repeat, and of the grams that lead equal strings to each other.
LENGTH = 100
GRAM = 36
# Bytes of texts that are cut up at once; a place there takes 20 bits.
STRETCH = 1 << 20
_PLACE = np.uint64((1 << 20) - 1)
# Bytes of blocks whose suffixes are sorted at once.
HELD = 1 << 21
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
# Blocks with the same leader whose suffixes one task sorts, at most.
LARGE = 2_000
# Repeated blocks that a task remembers.
REMEMBERED = 100_000
# The place of a document without doc_id: after all others.
LAST = 2**63 - 1


def drop_repeated_passages(documents: DataFrame, length: int = LENGTH, gram: int = GRAM, large: int = LARGE) -> DataFrame:
    """Remove each byte that is covered by a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further up in the
    same one.  Returns ``doc_id``, ``rest`` (the bytes left, which can begin or
    end within a character), ``n_bytes``, ``n_removed`` and ``n_spans``
    (removed stretches) for every row of ``documents`` (``doc_id``, ``text``;
    other columns are ignored).  A null text is empty.  Repeated rows count as
    one document and give repeated results.  Different texts with the same
    doc_id are told apart by a hash, which also orders them; documents without
    one come last.

    Every string is led by its gram with the smallest hash, so equal strings
    are led by equal grams.  Neighbouring strings with the same leader form a
    block.  A block that occurs again is removed whole where it is not first.
    Only distinct blocks whose leader also leads others can still share
    strings: their suffixes are sorted, and equal neighbours found.

    Each task passes on only the first of the equal blocks that it meets, so a
    passage of very many documents doesn't gather in one task.  Where a leader
    has more than ``large`` distinct blocks, their strings are dealt out by
    their own hashes instead.
    """
    spark = documents.sparkSession
    shared = stored(documents.groupBy(F.col("doc_id").cast("long").alias("id")).count().where("count > 1").select("id"), "shared-ids")
    doc_id = F.col("doc_id").cast("long")
    texts = documents.join(shared, doc_id == shared["id"], "left").select(
        doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(LAST)).alias("doc"),
        F.when(doc_id.isNull() | F.col("id").isNotNull(), F.xxhash64("text")).otherwise(0).alias("version"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    blocks = texts.select("doc", "version", "text").mapInArrow(
        lambda batches: _blocks(batches, length, gram), "leader long, hash long, doc long, version long, spot long, known boolean"
    )
    order = ["doc", "version", "spot"]
    same = Window.partitionBy("known", "leader", "hash").orderBy(*order)
    led = Window.partitionBy("known", "leader")
    judged = stored(
        blocks.repartition("known", "leader").sortWithinPartitions("known", "leader", "hash", *order)
        .withColumn("again", F.col("known") | (F.rank().over(same) > 1))
        .withColumn("mixed", F.min("hash").over(led) != F.max("hash").over(led))
        .where("again or mixed").select("leader", *order, "again"),
        "repeated-blocks",
    )
    # Where a block begins, how many strings begin in it, and how far in its leader is.
    first = judged.where("not again")
    crowded = stored(first.groupBy("leader").agg((F.count("*") > large).alias("crowded")).where("crowded"), "crowded-leaders")
    first = first.join(crowded, "leader", "left").groupBy("doc", "version").agg(
        F.collect_set(F.struct("spot", "leader", F.col("crowded").isNotNull().alias("crowded"))).alias("spots")
    )
    doubtful = (
        texts.select("doc", "version", "text").join(first, ["doc", "version"]).select("doc", "version", "text", F.explode("spots").alias("s"))
        .select("s.leader", "s.crowded", "doc", "version", "s.spot",
                F.substring("text", (F.shiftright("s.spot", 14) + 1).cast("int"),
                            (F.shiftright("s.spot", 7).bitwiseAND(F.lit(127)) + length).cast("int")).alias("block"))
    )
    ranges = "doc long, version long, start long, length long"
    columns = ["leader", *order, "block"]
    doubtful = stored(doubtful, "doubtful-blocks")
    strings = stored(
        doubtful.where("crowded").select(*columns).mapInArrow(
            lambda batches: _strings(batches, length), "leader long, doc long, version long, spot long, block binary, known boolean"
        ),
        "crowded-strings",
    )
    doubtful = doubtful.where("not crowded").select(*columns).union(strings.where("not known").select(*columns))
    partly = doubtful.repartition("leader").sortWithinPartitions("leader").mapInArrow(lambda batches: _shared(batches, length), ranges)
    whole = judged.where("again").select(*order).union(strings.where("known").select(*order)).select(
        "doc", "version", F.shiftright("spot", 14).alias("start"), (F.shiftright("spot", 7).bitwiseAND(F.lit(127)) + length).alias("length")
    )
    cuts = whole.union(partly).groupBy("doc", "version").agg(
        F.collect_list(F.shiftleft("start", 10).bitwiseOR(F.col("length"))).alias("cuts")
    )
    return texts.join(cuts, ["doc", "version"], "left").select("doc_id", "text", "cuts").mapInArrow(
        _without, "doc_id long, rest binary, n_bytes long, n_removed long, n_spans long"
    )


class Prefixes:
    """Polynomial hashes of all prefixes of some bytes, from which that of any part follows."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _BASE)
        powers[0] = 1
        self.inverse = np.full(len(data) + 1, np.uint64(pow(int(_BASE), -1, 1 << 64)))
        self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]


def _blocks(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    """The blocks of all texts, some texts or a part of a long one at a time."""
    held: list[tuple[int, int, int, bytes]] = []
    size, repeats = 0, Repeats()
    for batch in batches:
        for doc, version, text in zip(*batch.columns, strict=True):
            text = text.as_py()
            for at in range(0, max(1, len(text) - length + 1), STRETCH // 2):
                part = text[at : at + STRETCH // 2 + length - 1]
                if size + len(part) > STRETCH - 1:
                    yield _cut_up(held, length, gram, repeats)
                    held, size = [], 0
                if len(part) >= length:
                    held.append((doc.as_py(), version.as_py(), at, part))
                    size += len(part)
    yield _cut_up(held, length, gram, repeats)


class Repeats:
    """Tells which of the equal things that a task meets can't be the first of all."""

    def __init__(self) -> None:
        self.first: dict[tuple[int, int], tuple[int, int, int]] = {}

    def known(self, high: np.ndarray, low: np.ndarray, doc: np.ndarray, version: np.ndarray, spot: np.ndarray) -> np.ndarray:
        """Where an equal pair of hashes with an earlier place was seen, now or before."""
        known = np.zeros(len(high), bool)
        if not len(high):
            return known
        order = np.lexsort((spot, version, doc, low, high))
        new = (np.diff(high[order], prepend=high[order[0]]) != 0) | (np.diff(low[order], prepend=low[order[0]]) != 0)
        new[0] = True
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        known[order] = (doc[order] != doc[first]) | (version[order] != version[first]) | (spot[order] != spot[first])
        if self.first:
            left = np.flatnonzero(~known)
            places = zip(doc[left].tolist(), version[left].tolist(), spot[left].tolist(), strict=True)
            pairs = zip(high[left].tolist(), low[left].tolist(), strict=True)
            known[left] = [pair in self.first and self.first[pair] < place for pair, place in zip(pairs, places, strict=True)]
        for i in set(first[known[order]].tolist()):
            if len(self.first) < REMEMBERED and not known[i]:
                self.first[int(high[i]), int(low[i])] = int(doc[i]), int(version[i]), int(spot[i])
        return known


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each string of the blocks as a block of its own, led by its own hash."""
    repeats = Repeats()
    for batch in batches:
        rows = [
            (doc, version, (spot >> 14) + i << 14, block[i : i + length])
            for doc, version, spot, block in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)
            for i in range(len(block) - length + 1)
        ]
        if rows:
            doc, version, spot = (np.array(c, np.int64) for c in list(zip(*rows, strict=True))[:3])
            high, low = (np.array([xxhash.xxh64_intdigest(r[3], seed) for r in rows], np.uint64).view(np.int64) for seed in (0, 1))
            columns = [high, doc, version, spot, pa.array([r[3] for r in rows], pa.binary()), repeats.known(high, low, doc, version, spot)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["leader", "doc", "version", "spot", "block", "known"])


def _cut_up(held: list[tuple[int, int, int, bytes]], length: int, gram: int, repeats: Repeats) -> pa.RecordBatch:
    text = b"".join(part for *_, part in held)
    ends = np.cumsum([len(part) for *_, part in held], dtype=np.int64)
    begins = np.append(0, ends)[:-1].astype(np.int64)
    columns = [np.zeros(0, np.int64)] * 5
    if held:
        data = np.frombuffer(text, np.uint8)
        place = np.arange(len(data) - gram + 1)
        grams = Prefixes(data).of(place, gram)
        grams = (grams ^ (grams >> np.uint64(31))) * _MIX
        # The smallest hash among the grams of a string, the first on a tie, and its place in the low bits.
        least, width = (grams & ~_PLACE) | place.astype(np.uint64), 1
        strings = length - gram + 1
        while width * 2 <= strings:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < strings:
            least = np.minimum(least[: width - strings], least[strings - width :])
        starts = np.zeros(len(data) + 1, np.int8)
        starts[begins] += 1
        starts[ends - length + 1] -= 1
        start = np.flatnonzero(np.cumsum(starts[: len(least)]))
        leader = (least[start] & _PLACE).astype(np.int64)
        new = np.flatnonzero((np.diff(leader, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        low, high = start[new], start[np.append(new[1:], len(start)) - 1]
        leader = leader[new]
        owner = np.searchsorted(begins, low, side="right") - 1
        about = np.array([entry[:3] for entry in held], np.int64)[owner]
        hashes = np.array([xxhash.xxh64_intdigest(text[i:j]) for i, j in zip(low.tolist(), (high + length).tolist(), strict=True)], np.uint64)
        spot = ((about[:, 2] + low - begins[owner]) << 14) | ((high - low) << 7) | (leader - low)
        columns = [grams[leader].view(np.int64), hashes.view(np.int64), about[:, 0], about[:, 1], spot]
    known = repeats.known(*columns)
    # Known repeats need no task of their leader any more, so they are spread evenly.
    columns[0] = np.where(known, columns[1] ^ columns[2] * 0x9E3779B1 ^ columns[4] * 0x85EBCA77, columns[0])
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, known)], ["leader", "hash", "doc", "version", "spot", "known"])


def _shared(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The parts of blocks whose strings are in an earlier block too; blocks arrive in order of their leaders."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > HELD:
            table = pa.Table.from_batches(held).combine_chunks()
            leader = table["leader"].to_numpy()
            # The last leader's blocks may go on in the next batch.
            others = np.flatnonzero(leader != leader[-1])
            if len(others):
                yield _shared_parts(table.slice(0, others[-1] + 1), length)
                held = table.slice(others[-1] + 1).combine_chunks().to_batches()
    if held:
        yield _shared_parts(pa.Table.from_batches(held), length)


def _shared_parts(table: pa.Table, length: int) -> pa.RecordBatch:
    leader, doc, version, spot = (table[c].to_numpy() for c in ("leader", "doc", "version", "spot"))
    blocks = table["block"].to_pylist()
    data = np.frombuffer(b"".join(blocks), np.uint8)
    begins = np.cumsum([0, *map(len, blocks)])[:-1]
    rank = np.zeros(len(blocks), np.int64)
    by_place = np.lexsort((spot, version, doc))
    changed = np.diff(doc[by_place], prepend=0) | np.diff(version[by_place], prepend=0) | np.diff(spot[by_place], prepend=0)
    rank[by_place] = np.cumsum(changed != 0)
    # A suffix for each string; equal strings have their leader at the same distance.
    count = ((spot >> 7) & 127) + 1
    block = np.repeat(np.arange(len(blocks)), count)
    within = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    ahead = (spot & 127)[block] - within
    grouped = np.lexsort((ahead, leader[block]))
    block, within, ahead = block[grouped], within[grouped], ahead[grouped]
    start = begins[block] + within
    group = np.cumsum((np.diff(leader[block], prepend=leader[block[0]]) != 0) | (np.diff(ahead, prepend=ahead[0]) != 0))
    order = sort_suffixes(data, start, group, rank[block], length)
    one, other = order[:-1], order[1:]
    # Equal hashes are verified byte by byte.
    equal = np.zeros(len(order), bool)
    maybe = np.flatnonzero((group[one] == group[other]) & (Prefixes(data).of(start[one], length) == Prefixes(data).of(start[other], length)))
    strings = np.lib.stride_tricks.sliding_window_view(data, length)
    for some in np.array_split(maybe, len(maybe) // 10_000 + 1):
        equal[some + 1] = (strings[start[one[some]]] == strings[start[other[some]]]).all(axis=1)
    first = np.maximum.accumulate(np.where(equal, 0, np.arange(len(order))))
    again = order[rank[block[order]] > rank[block[order[first]]]]
    again = again[np.argsort(start[again])]
    places, block = within[again], block[again]
    new = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(places, prepend=-2) != 1))
    last = np.append(new, len(again))[1:] - 1
    owner = block[new]
    columns = [doc[owner], version[owner], (spot[owner] >> 14) + places[new], places[last] - places[new] + length]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc", "version", "start", "length"])


def sort_suffixes(data: np.ndarray, start: np.ndarray, group: np.ndarray, rank: np.ndarray, length: int) -> np.ndarray:
    """Sort suffixes within their groups by their first ``length`` bytes and then ``rank``.

    A merge sort of all groups at once.  In each round every suffix finds its
    place in the run beside its own by binary search, and two suffixes are
    compared by the length of their common beginning, for which another binary
    search compares hashes of prefixes.  ``group`` must be in order.
    """
    hashes = Prefixes(data)
    order = np.arange(len(start))
    begin = np.searchsorted(group, group, side="left")
    end = np.searchsorted(group, group, side="right")
    # A byte that follows the whole length never decides.
    padded = np.append(data, np.zeros(1, np.uint8))

    def before(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        x, y = start[a], start[b]
        low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            alike = hashes.of(x, middle) == hashes.of(y, middle)
            low, high = np.where(alike, middle, low), np.where(alike, high, middle - 1)
        whole = low == length
        return np.where(whole, (rank[a] < rank[b]) | ((rank[a] == rank[b]) & (a < b)), padded[x + low] < padded[y + low])

    width, largest = 1, int((end - begin).max(initial=0))
    while width < largest:
        # Groups that fit into one run are sorted already.
        place = np.flatnonzero(end - begin > width)
        own, base, limit = order[place], begin[place], end[place]
        run = (place - base) // width
        low = np.minimum(base + (run ^ 1) * width, limit)
        high, beside = np.minimum(low + width, limit), low
        while (searched := np.flatnonzero(low < high)).size:
            middle = (low[searched] + high[searched]) // 2
            less = before(order[middle], own[searched])
            low = low.copy()
            low[searched] = np.where(less, middle + 1, low[searched])
            high[searched] = np.where(less, high[searched], middle)
        merged = order.copy()
        merged[base + (run // 2) * 2 * width + (place - base) % width + low - beside] = own
        order, width = merged, width * 2
    return order


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without its cuts, which may overlap."""
    for batch in batches:
        rests, removed, spans = [], [], []
        for text, cuts in zip(batch.column(1), batch.column(2), strict=True):
            text, kept, end, gone, n = text.as_py(), [], 0, 0, 0
            for cut in sorted(cuts.as_py() or ()):
                start, stop = cut >> 10, (cut >> 10) + (cut & 1023)
                if start > end or not n:
                    kept.append(text[end:start])
                    gone, n, end = gone + stop - start, n + 1, stop
                elif stop > end:
                    gone, end = gone + stop - end, stop
            rests.append(b"".join([*kept, text[end:]]))
            removed.append(gone)
            spans.append(n)
        sizes = [r + g for r, g in zip(map(len, rests), removed, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(rests, pa.binary()), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans))],
            ["doc_id", "rest", "n_bytes", "n_removed", "n_spans"],
        )
