"""Phrase collocations by Toivonen mining: a sample proposes phrases, full passes count them exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.operators.topk import top_k_per_group
from moodgauge.session import stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2_000
# Share of all places in texts in the sample, and how far below its share of the count a phrase may be there.
SAMPLE = 1 / 6
SLACK = 0.2
SEED = 42
# Words that a task counts before it passes the counts on.
HELD = 1_000_000
# Bits of the filter of proposed phrases: 16 MB in every task, whatever the size of the corpus.
FILTER_BITS = 27
# A-Z in lower case, and a full stop for all characters that end a piece.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz.........")
_MIX = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "mark long, lang string, phrase string, times long"


def collocations(
    documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, max_words: int = MAX_WORDS, sample: float = SAMPLE,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r``
    (the counts of its two parts), ``n`` (all words of the language) and
    ``score`` for the first ``top`` phrases of 2 to ``max_words`` words with at
    least ``min_count`` occurrences.  The score, 1000 a n / (l r) without its
    fraction, is that of the cut into two parts where it is lowest.  A phrase
    is left out if a longer one that contains it occurs as often.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored.  A
    null text is empty, a null language ``und``; repeated rows count again.
    Phrases don't cross ``. , ; : ! ?`` or line ends, and A-Z count as a-z.
    """
    counts = frequent_phrases(documents, min_count, max_words, sample, filter_bits)
    sizes = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    known = counts.where("words > 0").select("lang", "phrase", "words", F.col("times").alias("a"))
    longer = known.where("words > 1")
    word = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice("word", start, length), " ")
    # A cut at each place, with the counts of both parts.
    cuts = longer.withColumn("word", word).select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("first"),
                       part(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("rest"))
    parts = known.select("lang", F.col("phrase").alias("part"), F.col("a").alias("times"))
    cuts = (
        cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
        .join(sizes, "lang")
    )
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.withColumn("over", exact("a") * exact("n") * F.lit(1000)).withColumn("under", exact("l") * exact("r"))
    scored = cuts.withColumn("score", F.expr("over div under")).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    )
    # Phrases inside a longer one, with the highest count of those around them.
    inside = (
        longer.where("words > 2").withColumn("word", word)
        .select("lang", "a", "words", "word", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("length"))
        .select("lang", "a", "word", "length", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("length") + 1)).alias("start"))
        .groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("around"))
    )
    lasting = scored.join(inside, ["lang", "phrase"], "left").where("around is null or around < a")
    found = lasting.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")
    return top_k_per_group(found, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], top, "phrase").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def frequent_phrases(documents: DataFrame, min_count: int, max_words: int, sample: float, filter_bits: int) -> DataFrame:
    """Exact ``times`` of all phrases of up to ``max_words`` words that occur ``min_count`` times, per ``lang``.

    The phrases frequent in a sample are proposed.  A full pass counts them and
    their negative border: all phrases that are not proposed though both
    phrases a word shorter in them are.  The border is far larger and hardly
    ever frequent, so it is counted by 64-bit marks without its words.  A
    frequent mark there shows that the sample missed something; it is proposed
    too, and another pass counts what this adds, until no pass finds any more.

    Proposed phrases are marked in a filter of a fixed size.  Where it is
    full or two phrases share a mark, more than the border is counted, but a
    frequent phrase is never lost.  A row with ``words`` 0 has the number of
    all words of its language.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    least = max(2, int(min_count * sample * SLACK))
    nothing = np.zeros(1 << (filter_bits - 3), np.uint8)
    marks = texts.mapInArrow(_sample_counter(max_words, sample), "mark long, times long")
    proposed = marks.groupBy("mark").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
    passed, current = None, nothing | _filter(proposed, filter_bits)
    known = []
    while True:
        counted = _counted(spark, texts, max_words, passed, current, min_count)
        known.append(counted.where("phrase is not null").drop("mark"))
        more = _filter(counted.where("phrase is null"), filter_bits)
        if not more.any():
            break
        passed, current = current, current | more
    result = known[0]
    for table in known[1:]:
        result = result.union(table)
    return result


def _counted(
    spark: SparkSession, texts: DataFrame, max_words: int, passed: np.ndarray | None, current: np.ndarray, min_count: int
) -> DataFrame:
    """A full pass: phrases inside ``current`` and its border that an earlier pass with ``passed`` has not counted.

    Rows of the border have a ``mark`` only.
    """
    filters = spark.sparkContext.broadcast((passed, current))
    found = texts.mapInArrow(_phrase_counter(max_words, filters), COUNTS)
    counts = found.groupBy("mark", "lang", "phrase").agg(F.sum("times").alias("times"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return stored(
        counts.where((F.col("times") >= min_count) | (F.col("phrase") == "")).select("mark", "lang", "phrase", words.alias("words"), "times"),
        "phrase-counts",
    )


def _filter(marks: DataFrame, filter_bits: int) -> np.ndarray:
    """A bit set for each ``mark``, put together from 64-bit words of which there is a fixed number."""
    places = marks.select(F.shiftrightunsigned("mark", 64 - filter_bits).alias("place"))
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")
    ).toArrow()
    bits = np.zeros(1 << (filter_bits - 6), "<i8")
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint8)


class _Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class _Stretch:
    """Words of texts in one language as numbers, with a gap, number 0, after each piece."""

    def __init__(self, lang: str):
        self.seed = np.uint64(xxhash.xxh64_intdigest(lang))
        self.words = _Numbers({b".": 0})
        self.texts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        found = text.translate(PLAIN).replace(b".", b" . ").split()
        found.append(b".")
        self.texts.append(np.fromiter(map(self.words.__getitem__, found), np.int64, len(found)))
        self.size += len(found)

    def hashed(self) -> tuple[np.ndarray, np.ndarray]:
        """The number and the hash of the word at each place."""
        ids = np.concatenate(self.texts)
        return ids, np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64)[ids] ^ self.seed

    def levels(self, max_words: int, allowed: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple]:
        """For each length in words, the phrases' marks at each place and where both their parts are ``allowed``."""
        ids, hashes = self.hashed()
        marks, whole = hashes * _MIX, ids > 0
        yield ids, marks, whole
        for length in range(2, max_words + 1):
            if len(marks) < 2:
                return
            whole = whole & allowed(marks)
            whole = whole[:-1] & whole[1:]
            marks = _mixed(marks[:-1], hashes[length - 1 :])
            yield ids, marks, whole


def _mixed(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The marks of phrases that are a word longer."""
    mixed = (marks ^ (marks >> np.uint64(29))) * _MIX + hashes
    return (mixed ^ (mixed >> np.uint64(32))) * _MIX


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, _Stretch]]:
    """The texts by language, some at a time."""
    held: dict[str, _Stretch] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if lang not in held:
                held[lang] = _Stretch(lang)
            size -= held[lang].size
            held[lang].add(text.as_py())
            size += held[lang].size
            if size > HELD:
                yield from held.items()
                held, size = {}, 0
    yield from held.items()


def _sample_counter(max_words: int, sample: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts the phrases that begin at places drawn from all texts; whole texts would miss phrases that only few repeat."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draw = np.random.default_rng(SEED)
        for _, stretch in _stretches(batches):
            ids, hashes = stretch.hashed()
            start = np.flatnonzero((draw.random(len(ids)) < sample) & (ids > 0))
            marks = hashes[start] * _MIX
            for length in range(1, max_words + 1):
                found, times = np.unique(marks, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], ["mark", "times"])
                # The last place of a stretch is a gap, so a phrase never runs over its end.
                whole = ids[start + length] > 0
                start, marks = start[whole], marks[whole]
                marks = _mixed(marks, hashes[start + length])

    return count


def _phrase_counter(max_words: int, filters) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passed, current = filters.value
        bits = np.uint64(64 - int(len(current) * 8).bit_length() + 1)

        def inside(chosen: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
            def look_up(marks: np.ndarray) -> np.ndarray:
                place = marks >> bits
                return (chosen[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

            return look_up

        for lang, stretch in _stretches(batches):
            words, names = pa.array(stretch.words, pa.binary()).cast(pa.string()), None
            earlier = stretch.levels(max_words, inside(passed)) if passed is not None else None
            for length, (ids, marks, whole) in enumerate(stretch.levels(max_words, inside(current)), 1):
                if length == 1 and earlier is None:
                    yield _counts(lang=pa.array([lang]), phrase=pa.array([""]), times=np.array([np.count_nonzero(whole)]))
                # Phrases of a length are numbered by their first part's number and their last word.
                place = np.flatnonzero(whole)
                pairs = ids[place] if length == 1 else names[place] * len(words) + ids[place + length - 1]
                _, first, number, times = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
                names = np.zeros(len(ids), np.int64)
                names[place] = number
                start = place[first]
                proposed = inside(current)(marks[start])
                if earlier is not None:
                    # Counted before, unless it was in the border then and is proposed now.
                    fresh = ~next(earlier)[2][start] | (inside(passed)(marks[start]) != proposed)
                    start, times, proposed = start[fresh], times[fresh], proposed[fresh]
                yield _counts(mark=pa.array(marks[start[~proposed]].view(np.int64)), times=times[~proposed])
                start = start[proposed]
                phrases = pc.binary_join_element_wise(*(words.take(pa.array(ids[start + i])) for i in range(length)), " ")
                yield _counts(lang=pa.repeat(lang, len(phrases)), phrase=phrases, times=times[proposed])

    return count


def _counts(times: np.ndarray, **keys: pa.Array) -> pa.RecordBatch:
    """Rows of ``COUNTS``; keys that are not given are null."""
    columns = {"mark": pa.nulls(len(times), pa.int64()), "lang": pa.nulls(len(times), pa.string()), "phrase": pa.nulls(len(times), pa.string())}
    return pa.RecordBatch.from_pydict(columns | keys | {"times": pa.array(times.astype(np.int64))})
