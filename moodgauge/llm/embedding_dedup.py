"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodgauge.llm.components import connected_components
from moodgauge.session import stored

MIN_COSINE = 0.95
# Vectors that the rotation is learned from, at most.
SAMPLE = 20_000
ROUNDS = 50
# Codes of each vector, and their bits.  Each further code finds most of the pairs that those before it miss.
CODES = 2
BITS = 64
# Index tables of each code, each over a third of it, and the bits that may differ in one of them.
TABLES = 3
SEED = 42


def embedding_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, sample: int = SAMPLE) -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine`` and group them by their links.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept`` for every row of
    ``vectors`` (``vec_id``, ``embedding``; other columns are ignored).

    Vectors that are null, empty, zero, or hold nulls, NaN or infinities link
    with nothing, nor do vectors of different lengths with each other.  Equal
    vectors are compared once and count in each other's links.  Rows without
    vec_id count as links, but are in no group.  The rotation is learned from
    at most ``sample`` vectors; all vectors are indexed and searched.  The
    search can miss pairs near ``min_cosine``, but every link is checked in
    double precision.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    usable = (squares > 0) & (squares < float("inf")) & ~F.isnan(squares)
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    # Small files can hold many narrow rows, so no join with these tables is a broadcast.
    distinct = stored(
        rows.where("embedding is not null").groupBy("embedding")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("vector", F.monotonically_increasing_id()),
        "vectors",
    ).hint("merge")
    pairs = stored(_close_pairs(distinct, min_cosine, sample), "vector-links")
    ends = pairs.select("x", "y").union(pairs.select("y", "x"))
    counted = (
        ends.join(distinct.select(F.col("vector").alias("y"), "copies"), "y").groupBy("x").agg(F.sum("copies").alias("near"))
    )
    ids = distinct.select("vector", "vec_id")
    groups = connected_components(
        pairs.join(ids.toDF("x", "a"), "x").join(ids.toDF("y", "b"), "y").select("a", "b")
    )
    named = stored(
        distinct.join(counted, distinct.vector == counted.x, "left").join(groups, distinct.vec_id == groups.node, "left")
        .select("embedding", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"),
                F.coalesce("component", "vec_id").alias("component_id")),
        "vector-groups",
    ).hint("merge")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def _close_pairs(distinct: DataFrame, min_cosine: float, sample: int) -> DataFrame:
    """Pairs ``x`` < ``y`` of distinct vectors that the index finds and whose cosine is high enough."""
    drawn = draw_vectors(distinct, sample)
    sizes = drawn.map(len)
    models = {n: learn_rotation(np.stack(drawn[sizes == n])) for n in sizes.unique()}

    @F.pandas_udf("array<long>")
    def code(vectors: pd.Series) -> pd.Series:
        lengths = vectors.map(len).to_numpy()
        codes = np.zeros((len(vectors), CODES), np.int64)
        for n in np.unique(lengths):
            codes[lengths == n] = binary_codes(np.stack(vectors[lengths == n]), models.get(n))
        return pd.Series(list(codes), vectors.index)

    @F.pandas_udf("double")
    def cosine(x: pd.Series, y: pd.Series) -> pd.Series:
        found, lengths = np.zeros(len(x)), x.map(len).to_numpy()
        for n in np.unique(lengths):
            a, b = np.stack(x[lengths == n]), np.stack(y[lengths == n])
            found[lengths == n] = np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))
        return pd.Series(found, x.index)

    coded = stored(distinct.select("vector", F.size("embedding").alias("length"), code("embedding").alias("codes")), "codes")
    met = [index_pairs(coded.select("vector", "length", F.col("codes")[i].alias("code"))) for i in range(CODES)]
    vectors = distinct.select("vector", "embedding")
    return (
        reduce(DataFrame.union, met).distinct().join(vectors.toDF("x", "u"), "x").join(vectors.toDF("y", "v"), "y")
        .where(cosine("u", "v") >= min_cosine).select("x", "y")
    )


def draw_vectors(distinct: DataFrame, sample: int) -> pd.Series:
    """The vectors with the smallest hashes, at most ``sample``; few others are ranked with them."""
    share = 1.1 * sample / max(distinct.count(), 1)
    ranked = distinct.select("embedding", "vector", F.xxhash64("embedding").alias("hash"))
    if share < 1:
        ranked = ranked.where(F.col("hash") < int((share - 0.5) * 2**64))
    return ranked.orderBy("hash", "vector").limit(sample).select("embedding").toArrow()["embedding"].to_pandas()


def learn_rotation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean direction and projection whose signs give balanced codes, by iterative quantisation.

    Directions are centred and reduced to their principal axes, at most
    ``BITS``.  Then the rotation that brings them closest to their own signs
    is found by turns: take the signs, solve for the rotation, and repeat.
    Rotations from further random starts follow until all bits of all codes
    are in use, also for short vectors.
    """
    directions = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    mean = directions.mean(axis=0)
    centred = directions - mean
    axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :BITS]
    reduced = centred @ axes
    draw, projections = np.random.default_rng(SEED), []
    for _ in range(-(-CODES * BITS // axes.shape[1])):
        rotation = np.linalg.qr(draw.normal(size=(axes.shape[1],) * 2))[0]
        for _ in range(ROUNDS):
            signs = np.where(reduced @ rotation >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(signs.T @ reduced)
            rotation = (left @ right).T
        projections.append(axes @ rotation)
    return mean, np.hstack(projections)[:, : CODES * BITS]


def binary_codes(vectors: np.ndarray, model: tuple[np.ndarray, np.ndarray] | None) -> np.ndarray:
    """The signs of the rotated directions, a row of signed 64-bit integers each; zeros for a length that wasn't sampled."""
    if model is None:
        return np.zeros((len(vectors), CODES), np.int64)
    mean, projection = model
    bits = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True) - mean) @ projection >= 0
    return np.packbits(bits, axis=1).view(">i8").astype(np.int64)


def index_pairs(coded: DataFrame) -> DataFrame:
    """Pairs ``x`` < ``y`` whose codes differ in at most two bits of some table's part, each pair once.

    A vector is listed in each table under its part of the code and under that
    part with any one bit flipped, so vectors two bits apart meet under a key
    between them.  Of the keys and tables where a pair meets, the conditions
    let only one through.  The lists are much larger than the table they come
    from, by which Spark would judge whether to broadcast them, so both are sorted.
    """
    edges = [round(i * BITS / TABLES) for i in range(TABLES + 1)]
    parts = [range(i, j) for i, j in zip(edges, edges[1:], strict=False)]
    masks = [_signed(sum(1 << i for i in part)) for part in parts]
    flips = [(t, _signed(flip)) for t, part in enumerate(parts) for flip in (0, *(1 << i for i in part))]
    listed = coded.select("*", F.explode(F.array(*(
        F.struct(F.lit(t).alias("slot"), F.lit(flip).alias("flip"),
                 F.col("code").bitwiseAND(F.lit(masks[t])).bitwiseXOR(F.lit(flip)).alias("key")) for t, flip in flips
    ))).alias("entry")).select("vector", "length", "code", "entry.*").hint("merge")
    x, y = listed.alias("x"), listed.alias("y")
    differ = F.col("x.code").bitwiseXOR(F.col("y.code"))
    once = (F.col("x.flip") == 0) | ((F.col("y.flip") != 0) & (F.col("x.flip") < F.col("y.flip")))
    first: Column = F.lit(True)
    for t, mask in enumerate(masks[:-1]):
        first = first & ((F.col("x.slot") <= t) | (F.bit_count(differ.bitwiseAND(F.lit(mask))) > 2))
    same = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("slot", "key", "length")]
    return x.join(y, same[0] & same[1] & same[2] & (F.col("x.vector") < F.col("y.vector")) & once & first).select(
        F.col("x.vector").alias("x"), F.col("y.vector").alias("y")
    )


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits
