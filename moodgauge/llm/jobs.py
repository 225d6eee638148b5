"""The corpus operators over whole tables, with production settings.

Each job takes ``(spark, folder)``, where the folder holds one Parquet dataset
per table, and returns the operator's decisions in a compact form.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodgauge.llm.collocations import collocations
from moodgauge.llm.embedding_dedup import embedding_groups
from moodgauge.llm.exact_dedup import exact_groups
from moodgauge.llm.language import language_finder, learn_languages
from moodgauge.llm.line_dedup import drop_repeated_lines
from moodgauge.llm.mixing import mix_counts
from moodgauge.llm.packing import pack_documents
from moodgauge.llm.passage_dedup import drop_repeated_passages
from moodgauge.llm.simhash import simhash_groups
from moodgauge.llm.token_counts import count_tokens
from moodgauge.llm.warc import capture_index, write_archives
from moodgauge.llm.whitening import whiten
from moodgauge.session import run_folder

TOKEN_LIMIT = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 4-word shingles differ in at most 4 bits."""
    return simhash_groups(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones; the rest is held out."""
    documents = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    )
    found = language_finder(learn_languages(documents.where("not held_out")))
    return documents.select("doc_id", "held_out", found("text").alias("found")).select("doc_id", "held_out", "found.*")


def archive_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back and list the records in order of URL key and time."""
    archives = run_folder(spark, "archives")
    write_archives(_table(spark, folder, "pages"), archives)
    return capture_index(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "position"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, white space aside."""
    return exact_groups(_table(spark, folder, "documents"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return embedding_groups(_table(spark, folder, "embeddings"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because they repeat across documents, and a digest of what stays."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, each window mixed as the corpus is."""
    return pieces(_table(spark, folder, "documents"))


def pieces(documents: DataFrame) -> DataFrame:
    """Each packed piece with a checksum in place of its token ids."""

    @F.pandas_udf("long")
    def checksum(ids: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.frombuffer(x, f"<u{w}").astype("<u4")) for x, w in zip(ids, width, strict=True)], dtype="int64")

    return pack_documents(documents, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "start", "length", checksum("ids", "width").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def quality_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good are twice as likely to be drawn as unlabelled ones, and those labelled as bad half as likely."""
    weight = F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5).otherwise(1.0)
    return _table(spark, folder, "labels").select("doc_id", weight.alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of each document."""
    return mix_counts(_table(spark, folder, "documents"), quality_weights(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of bytes and tokens of each document, and whether it is longer than 1,024 tokens."""
    return count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their first 16 principal components, each scaled to variance 1."""
    return whiten(_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return collocations(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each document because 100 bytes around them also start earlier, and a digest of what stays."""
    return drop_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("rest", 256).alias("kept_sha256")
    )
