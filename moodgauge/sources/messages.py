"""Decode relay-topic messages into typed posts.

A message value is UTF-8 JSON.  It is accepted when it is an object whose
top-level ``text`` is a JSON string (possibly empty).  Rejected messages carry
a reason instead: ``corrupt`` (empty or not JSON), ``not_object``, ``no_text``
(absent or null) or ``bad_text`` (text of another JSON type).

Values are parsed once into Spark's VARIANT type; every field is then a cheap
path lookup, and indented, compact, escaped and unescaped forms decode alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.functions.once import with_columns_once

_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}(:?\d{2})?)$"

# Put after each value to see that nothing else follows it.
_END = "end-of-message-5c1d7a3e90b24f6881"

DECODED_COLUMNS = [
    "topic", "partition", "offset", "timestamp", "post_id", "ts", "lang", "user_id", "handle",
    "text", "hashtags",
]


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason`` and the decoded post fields to every message.

    ``reason`` is null for accepted messages.  Decoded fields are null for
    rejected ones.  The value is parsed once per message and the reason is
    judged once, even when a later step filters on it; the fields themselves
    are plain projections, so a job pays only for the fields it reads.
    """
    # Of a repeated key the last value counts, as in most JSON readers.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    value_text = F.col(value_col).cast("string")
    # The parser ignores what follows a value.  In an array that ends with a
    # text no message holds, a value that isn't alone has something else beside it.
    pair = F.try_parse_json(F.when(F.is_valid_utf8(value_text), F.concat(F.lit("["), value_text, F.lit(f',"{_END}"]'))))
    paired = with_columns_once(messages, {"_pair": pair})
    alone = F.expr("try_variant_get(_pair, '$[1]', 'string')").eqNullSafe(F.lit(_END))
    parsed = with_columns_once(
        paired,
        {"_json": F.when(alone, F.expr("try_variant_get(_pair, '$[0]', 'variant')")),
         "_is_object": value_text.rlike("^[ \\t\\n\\r]*\\{")},
    )

    def node(path: str) -> Column:
        return F.expr(f"try_variant_get(_json, '{path}', 'variant')")

    def kind(path: str) -> Column:
        return F.schema_of_variant(node(path))

    reason = (
        F.when(F.col("_json").isNull(), F.lit("corrupt"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(node("$.text").isNull() | F.is_variant_null(node("$.text")), F.lit("no_text"))
        .when(kind("$.text") != F.lit("STRING"), F.lit("bad_text"))
    )
    judged = with_columns_once(parsed, {"reason": reason})
    ok = F.col("reason").isNull()

    def integer_at(path: str) -> Column:
        return F.when(ok & (kind(path) == F.lit("BIGINT")), F.expr(f"try_variant_get(_json, '{path}', 'bigint')"))

    def string_at(path: str) -> Column:
        return F.when(ok, F.expr(f"try_variant_get(_json, '{path}', 'string')"))

    ts_text = F.expr("try_variant_get(_json, '$.ts', 'string')")
    ts = F.when(ok & (kind("$.ts") == F.lit("STRING")) & ts_text.rlike(_ISO_INSTANT), ts_text.try_cast("timestamp"))
    # Plain projections: fields a job does not use are pruned away.
    kept = [c for c in messages.columns if c not in ("post_id", "ts", "lang", "user_id", "handle", "text", "hashtags")]
    return judged.select(
        *kept,
        "reason",
        integer_at("$.post_id").alias("post_id"),
        ts.alias("ts"),
        string_at("$.lang").alias("lang"),
        integer_at("$.user.id").alias("user_id"),
        string_at("$.user.handle").alias("handle"),
        string_at("$.text").alias("text"),
        F.when(ok, F.expr("try_variant_get(_json, '$.hashtags', 'array<string>')")).alias("hashtags"),
    )


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Accepted messages with the decoded columns."""
    return decode_messages(messages).where(F.col("reason").isNull()).select(*DECODED_COLUMNS)


def message_rejects(messages: DataFrame) -> DataFrame:
    """``partition, offset, reason`` of every message that cannot be scored."""
    return (
        decode_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason")
    )
