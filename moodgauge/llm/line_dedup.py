"""Lines that repeat across documents, by levelled sorted runs of line hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.shared import BLANKS
from moodgauge.session import stored

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
# Runs of a level that are compacted into one of the next.
FAN_IN = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEY = ["high", "low"]


class LineRuns:
    """Sorted runs of ``high``, ``low`` (a 128-bit line hash), ``documents`` and ``last`` (largest doc_id).

    Batches of documents come in falling order of doc_id.  Each is
    merge-anti-joined with the runs: a line that no run holds is new, and its
    largest doc_id in the batch is final.  Known lines add to the counts only;
    their ``last`` is null, so of all runs one gives a line's ``last``.

    A batch adds a run to level 0; ``FAN_IN`` runs of a level are compacted into
    one of the next, so that n batches leave few runs and each entry is
    rewritten only log n times.  Runs are immutable tables in the shared
    checkpoint folder.
    """

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``doc_id``, ``high``, ``low``, whose doc_ids are smaller than all before."""
        entries = lines.groupBy(*KEY).agg(F.count_distinct("doc_id").alias("documents"), F.max("doc_id").alias("last"))
        if runs := self._runs():
            # An anti-join that also returns what it found, so that both parts cost one merge.
            held = reduce(DataFrame.unionAll, runs).where("last IS NOT NULL").select(*KEY, F.lit(True).alias("known"))
            entries = entries.join(held, KEY, "left").select(*KEY, "documents", F.when(F.col("known").isNull(), F.col("last")).alias("last"))
        self._put(0, entries)

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _put(self, level: int, entries: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(entries.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == FAN_IN:
            runs, self.levels[level] = self.levels[level], []
            self._put(level + 1, _merged(runs))

    def entries(self) -> DataFrame:
        """All runs as one."""
        return _merged(self._runs())


def _merged(runs: list[DataFrame]) -> DataFrame:
    if len(runs) == 1:
        return runs[0]
    return reduce(DataFrame.unionAll, runs).groupBy(*KEY).agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES
) -> DataFrame:
    """Drop lines that occur in many documents, except in the document with the largest doc_id.

    Returns ``doc_id``, ``text`` (the lines that stay), ``n_lines`` and
    ``n_dropped`` for every row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored).  Lines count as equal if they are once ASCII white
    space at their ends is cut off and A-Z lower-cased; shorter lines than
    ``min_chars`` always stay.  A null text is one empty line.  Rows with the
    same doc_id count as one document; rows without one keep all lines and
    don't count.

    Documents go into the runs in batches, those with the largest doc_ids first,
    so a batch's anti-join with the runs tells which document keeps a line.
    Whether a line is frequent is known once all batches have been added.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("hint", F.xxhash64("text"))
    lines = stored(
        rows.where("doc_id is not null")
        .select("doc_id", "hint", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
        .withColumn("line", line_key("line")).where(F.char_length("line") >= min_chars)
        .select("doc_id", "hint", "place", F.xxhash64("line").alias("high"), F.xxhash64(F.lit(1), "line").alias("low")),
        "lines",
    )
    runs = LineRuns()
    for batch in falling_batches(lines, batches):
        runs.add(batch)
    frequent = stored(runs.entries().where(F.col("documents") >= min_documents), "frequent-lines")
    dropped = (
        lines.join(frequent, ["high", "low"]).where("doc_id <> last")
        .groupBy("doc_id", "hint").agg(F.collect_set("place").alias("places"))
    )
    split = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.array_size("lines") - 1), "places")
    return (
        rows.join(stored(dropped, "dropped-lines"), ["doc_id", "hint"], "left").withColumn("lines", split)
        .select(
            "doc_id",
            F.when(F.col("places").isNull(), F.col("text"))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("text"),
            F.array_size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )


def falling_batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Cut ``lines`` into up to ``batches`` ranges of doc_id with about equally many lines, the largest doc_ids first."""
    shares = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("doc_id", shares).alias("cuts")).first().cuts if shares else []
    rest, found = lines, []
    for cut in sorted(set(cuts or []), reverse=True):
        found.append(rest.where(F.col("doc_id") > cut))
        rest = rest.where(F.col("doc_id") <= cut)
    return [*found, rest]


def line_key(line: str) -> Column:
    """The line without white space at its ends, A-Z in lower case."""
    key = F.btrim(line, F.lit(BLANKS))
    plain = F.octet_length(key) == F.char_length(key)
    return F.when(plain, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))
