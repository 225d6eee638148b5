"""Exact duplicates by naming text blocks with integers, with no reliance on hashes being unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.shared import BLANKS
from moodgauge.session import stored

# Bytes of a text block.
BLOCK = 16_384


def exact_groups(documents: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once all ASCII white space is deleted.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` for every row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored).  The longest original text stays, of equally long
    ones that with the smallest doc_id.  A null text counts as empty.  A
    repeated row counts in the group size; repeats of the row that stays are
    all marked as kept.  A row without doc_id stays only if its group has none.
    """
    facts = stored(
        documents.select(
            F.col("doc_id").cast("long"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("points"),
            squeezed().alias("body"),
        ).select("doc_id", "points", F.octet_length("body").alias("bytes"), F.xxhash64("body").alias("hint"),
                 F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")),
        "text-facts",
    )
    # Equal texts have equal lengths and hashes, so a text alone with its own has no copy.
    shared = stored(facts.groupBy("bytes", "hint").count().where("count > 1").drop("count"), "shared-hints")
    bodies = (
        documents.select(F.col("doc_id").cast("long"), squeezed().alias("body"))
        .select("doc_id", "body", F.octet_length("body").alias("bytes"), F.xxhash64("body").alias("hint"))
        .join(shared, ["bytes", "hint"], "left_semi")
    )
    names = text_names(bodies.select(F.struct("doc_id", "hint").alias("owner"), F.col("body").cast("binary").alias("body")))
    names = names.select("owner.*", "name")
    same = F.col("f.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("f.hint") == F.col("n.hint"))
    named = stored(facts.alias("f").join(names.alias("n"), same, "left").select("f.*", "n.name"), "named-texts")
    groups = stored(
        named.where("name is not null").groupBy("name").agg(
            F.count("*").alias("group_size"), F.max(F.struct("points", (-F.col("doc_id")).alias("turned"))).alias("best")
        ).select("name", "group_size", (-F.col("best.turned")).alias("keep_id")),
        "text-groups",
    )
    columns = ["doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"]
    alone = named.where("name is null").withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return named.join(groups, "name").select(*columns).union(alone.select(*columns))


def squeezed() -> Column:
    """The column ``text`` without ASCII white space; null gives an empty text."""
    text = F.coalesce("text", F.lit(""))
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(""))
    return text


def text_names(texts: DataFrame, block: int = BLOCK) -> DataFrame:
    """An integer ``name`` for each ``owner``, equal exactly where the binary ``body`` is equal.

    Distinct blocks of fixed size are sorted and numbered.  Then neighbouring
    names are paired, and distinct pairs sorted and numbered in turn, until one
    name is left of every text.  An owner with repeated equal rows has one name.
    """
    count = F.greatest(F.ceil(F.length("body") / block), F.lit(1))
    blocks = texts.select(
        "owner",
        F.posexplode(F.transform(F.sequence(F.lit(0), (count - 1).cast("int")),
                                 lambda i: F.substring(F.col("body"), i * block + 1, F.lit(block)))).alias("place", "a"),
    )
    named = _numbered(blocks.withColumn("b", F.lit(0).cast("long")))
    while named.agg(F.max("place")).first()[0]:
        pairs = named.groupBy("owner", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.max(F.when(F.col("place") % 2 == 0, F.col("name"))).alias("a"),
            F.coalesce(F.max(F.when(F.col("place") % 2 == 1, F.col("name"))), F.lit(-1)).alias("b"),
        )
        named = _numbered(pairs)
    return named.select("owner", "name").distinct()


def _numbered(rows: DataFrame) -> DataFrame:
    """Replace ``a`` and ``b`` by the ``name`` of the pair, its number among the sorted distinct pairs.

    Pairs are spread over tasks by ranges of their hash, whose borders Spark
    finds from a sample of short numbers instead of whole blocks.
    """
    distinct = (
        rows.select("a", "b").distinct().repartitionByRange(F.xxhash64("a", "b")).sortWithinPartitions("a", "b")
        .withColumn("name", F.monotonically_increasing_id())
    )
    return stored(rows.join(distinct, ["a", "b"]).select("owner", "place", "name"), "block-names")
