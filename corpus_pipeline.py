"""Turn crawled documents into packed training sequences, stage by stage.

Each stage works on all documents that the one before has kept.  Its result is
stored before the next begins, so a lost executor costs part of a stage only.
A stage first deletes the tables that the one before it made on the way to its
result.  One pipeline runs in a process at a time.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.llm import jobs
from moodgauge.llm.exact_dedup import exact_groups
from moodgauge.llm.language import UNDETERMINED, language_finder, learn_languages
from moodgauge.llm.mixing import mix_counts
from moodgauge.llm.simhash import simhash_groups
from moodgauge.session import delete_tables, stored, tables_noted

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Folders of the tables that the latest stage has made on the way to its result.
_passing: list[str] = []


def tidy(stage: Stage) -> Stage:
    """Delete the tables of the stage before, whose result is stored by now, and note those of this one."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_tables(spark, _passing)
        with tables_noted(_passing):
            return stage(spark, docs, sf_dir)

    return run_stage


@tidy
def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in missing language codes if any labelled text teaches a language."""
    sample = learn_languages(docs)
    if not sample:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_finder(sample)("text")["lang_pred"].alias("found")
    judged = docs.select(F.struct(*docs.columns).alias("doc"), found).where(F.col("found") != UNDETERMINED)
    return judged.select("doc.*", "found").withColumn("lang", F.coalesce("lang", "found")).select(*docs.columns)


@tidy
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group with equal texts: the longest, of equally long ones that with the smallest doc_id."""
    rows = _numbered(docs)
    groups = exact_groups(_texts(rows)).select(F.col("doc_id").alias("number"), F.col("keep_id").alias("group"))
    return _first_of_each(rows, groups, -F.coalesce(F.char_length("doc.text"), F.lit(0)))


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group with close fingerprints: that with the smallest doc_id."""
    rows = _numbered(docs)
    groups = simhash_groups(_texts(rows), shingle_words=4, max_bits=4)
    return _first_of_each(rows, groups.select(F.col("doc_id").alias("number"), F.col("component_id").alias("group")))


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    rows = _numbered(docs)
    quality = jobs.quality_weights(spark, sf_dir).withColumnRenamed("doc_id", "judged")
    weights = rows.join(quality, F.col("doc.doc_id") == F.col("judged")).select(F.col("number").alias("doc_id"), "weight")
    copies = mix_counts(_texts(rows, "source"), weights).where("copies > 0").select(
        F.col("doc_id").alias("number"), F.col("copies").cast("int").alias("copies")
    )
    return rows.join(copies, "number").select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


@tidy
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into training sequences."""
    return jobs.pieces(docs)


STAGES = [
    ("language ID", identify_language),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    delete_tables(spark, _passing)
    return docs


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` with a stored ``number`` of its own, since a doc_id can be missing or occur twice."""
    return stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct(*docs.columns).alias("doc")), "numbered-rows")


def _texts(rows: DataFrame, *others: str) -> DataFrame:
    """The texts and other columns of numbered rows, with the number in place of the doc_id."""
    return rows.select(F.col("number").alias("doc_id"), *(F.col(f"doc.{c}").alias(c) for c in ("text", *others)))


def _first_of_each(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """Exactly one row of each ``group``: the first by ``order``, then by doc_id with nulls last, then by ``number``."""
    doc_id = F.col("doc.doc_id")
    places = rows.select("number", F.struct(*order, doc_id.isNull(), doc_id, "number").alias("place"))
    first = groups.join(places, "number").groupBy("group").agg(F.min("place").alias("place")).select("place.number")
    return rows.join(first, "number", "left_semi").select("doc.*")
