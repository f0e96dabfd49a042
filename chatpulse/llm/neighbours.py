"""Approximate nearest neighbours with a forest of hash-prefix trees.

Each tree gives a vector a string of sign bits from its own random directions
and keeps the vectors in the order of their strings, cut into blocks by leading
bits.  A query starts at the longest prefix it shares with anything and moves up
all trees together, one bit at a time, until the prefixes cover enough rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.session import materialize

TREES = 6
HASH_BITS = 16
NEIGHBOURS = 10
COVER_SHARE = 1.45
BLOCK_ROWS = 16_384
SEED = 11


def _directions(dimensions: int, trees: int) -> np.ndarray:
    return np.random.default_rng([SEED, dimensions]).normal(size=(trees * HASH_BITS, dimensions))


def hashed(vectors: DataFrame, trees: int = TREES) -> DataFrame:
    """``vec_id, vector`` with one row per tree: ``tree`` and ``hash``, the row's sign bits as an integer."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = 1 << np.arange(HASH_BITS - 1, -1, -1)
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            hashes = np.zeros((batch.num_rows, trees), np.int32)
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                values = batch.column(1).take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
                signs = values @ _directions(int(size), trees).T > 0
                hashes[rows] = signs.reshape(len(rows), trees, HASH_BITS) @ weights
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(hashes), pa.list_(pa.int32()))], ["vec_id", "vector", "hashes"])

    rows = vectors.mapInArrow(compute, "vec_id long, vector array<double>, hashes array<int>")
    return rows.select("vec_id", "vector", F.posexplode("hashes").alias("tree", "hash"))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows whose vector has only finite components, not all zero."""
    value = F.col(column).cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(math.inf)) & ~F.isnan(x))
    return rows.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def search(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, share: float = COVER_SHARE, trees: int = TREES) -> DataFrame:
    """The ``k`` nearest rows found for each query, by Euclidean distance in double precision.

    Both inputs have ``vec_id`` and ``vector``; a row is never its own neighbour, and vectors
    are compared only with others of their length.  Returns ``query_id, rank, vec_id, score``,
    ties to the smaller vec_id.  A query moves up until its prefixes hold ``share`` times the
    number of rows, counted over all trees; data without structure needs a large share for a
    high recall, clustered data a small one.  Of equal vectors, only the k + 1 with the
    smallest ids can be results, so only those enter the trees.
    """
    alike = Window.partitionBy("vector").orderBy("vec_id")
    kept = vectors.withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy")
    rows = materialize(hashed(kept, trees), "forest")
    total = rows.where("tree = 0").count()
    wanted = max(trees * (k + 1), share * total)
    block_bits = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total) / BLOCK_ROWS))))
    asked = materialize(hashed(queries, trees), "forest-queries")

    def prefix(depth, bits=HASH_BITS):
        return F.expr(f"shiftright(hash, {bits} - {depth})")

    depths = F.explode(F.sequence(F.lit(0), F.lit(HASH_BITS))).alias("depth")
    leaves = rows.groupBy("tree", "hash").agg(F.count("*").alias("rows"))
    sizes = leaves.select("tree", "hash", "rows", depths).groupBy("tree", "depth", prefix("depth").alias("prefix")).agg(F.sum("rows").alias("rows"))
    paths = asked.select("vec_id", "tree", "hash", depths).select("vec_id", "tree", "depth", prefix("depth").alias("prefix"))
    covered = paths.join(sizes, ["tree", "depth", "prefix"]).groupBy("vec_id", "depth").agg(F.sum("rows").alias("rows"))
    level = covered.groupBy("vec_id").agg(F.coalesce(F.max(F.when(F.col("rows") >= wanted, F.col("depth"))), F.lit(0)).alias("depth"))
    low = F.expr(f"case when depth >= {block_bits} then shiftright(hash, {HASH_BITS - block_bits}) else shiftleft(shiftright(hash, {HASH_BITS} - depth), {block_bits} - depth) end")
    width = F.expr(f"case when depth >= {block_bits} then 1 else shiftleft(1, {block_bits} - depth) end")
    visits = asked.join(level, "vec_id").select("vec_id", "vector", "tree", "hash", "depth", F.explode(F.sequence(low, low + width - 1)).alias("block"))
    blocks = rows.withColumn("block", F.shiftright("hash", HASH_BITS - block_bits))

    def nearest(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values(["hash", "vec_id"])
            for size, same in queries.groupby(queries["vector"].str.len()):
                own = rows[rows["vector"].str.len() == size]
                if len(own):
                    found += _nearest_in_block(same, own, k)
        parts = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), parts)))

    near = visits.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(nearest, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query, the k nearest of the block's rows that share its prefix."""
    points, ids, hashes = np.stack(rows["vector"].to_numpy()), rows["vec_id"].to_numpy(), rows["hash"].to_numpy()
    norms, found = np.einsum("ij,ij->i", points, points), []
    for query, vector, value, depth in zip(queries["vec_id"], queries["vector"], queries["hash"], queries["depth"]):
        free = HASH_BITS - depth
        first, last = np.searchsorted(hashes, [value >> free << free, (value >> free) + 1 << free])
        rough = norms[first:last] - 2 * (points[first:last] @ vector)
        rough[ids[first:last] == query] = math.inf
        if len(rough) > 4 * k:
            limit = np.partition(rough, k)[k]
            near = first + np.flatnonzero(rough <= limit + 1e-9 * (abs(limit) + vector @ vector))
        else:
            near = np.arange(first, last)
        near = near[ids[near] != query]
        score = np.sqrt(((points[near] - vector) ** 2).sum(1))
        best = np.lexsort((ids[near], score))[:k]
        found.append((np.full(len(best), query), ids[near][best], score[best]))
    return found


def hundredth_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest rows found for every vector whose id is divisible by 100, among all rows of ``embeddings``."""
    vectors = usable(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return search(vectors, vectors.where("vec_id % 100 = 0"))
