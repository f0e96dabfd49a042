"""Shard assignment by jump consistent hashing: a key's shard follows from the key and the shard count alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

SHARDS = 24

_WORD = "18446744073709551616BD"
_MULTIPLIER = "2862933555777941757BD"


def jump_hash(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a 64-bit key.

    A key's state walks through a fixed pseudo-random sequence; each step jumps to the next
    shard count at which the key would move, and the last jump below ``shards`` is its place.
    With one more shard a key either stays or moves to the new shard.  The walk is at most
    ``shards`` steps; the 64-bit products are taken in decimals, which do not overflow.
    """
    state = F.when(key < 0, key.cast("decimal(38,0)") + F.expr(_WORD)).otherwise(key.cast("decimal(38,0)")).cast("decimal(20,0)")
    start = F.struct(state.alias("state"), F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))

    def step(walk: Column, _: Column) -> Column:
        state = ((walk["state"] * F.expr(_MULTIPLIER) + 1) % F.expr(_WORD)).cast("decimal(20,0)")
        reach = (walk["next"] + 1) * (F.lit(2147483648.0) / (F.floor(state / F.lit(8589934592)).cast("double") + 1))
        moved = F.struct(state.alias("state"), walk["next"].alias("shard"), F.floor(reach).cast("long").alias("next"))
        return F.when(walk["next"] < shards, moved).otherwise(walk)

    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step, lambda walk: walk["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard``, its place there ``slot`` (0, 1, ... without gaps), and ``grown_shard``.

    ``grown_shard`` is the shard after one more is appended.  Keys of any type work and are
    hashed first; all null keys share a shard.  Existing columns of the three names are
    replaced.  Slots follow (slice, key), where slices are hash ranges of the keys: a shard
    is numbered slice by slice from a table of slice sizes, so no task sorts a whole shard.
    Rows with equal keys take neighbouring slots in any order.
    """
    session = rows.sparkSession
    slices = int(session.conf.get("spark.sql.shuffle.partitions"))
    hashed = F.xxhash64(F.col(key))

    def placed(frame: DataFrame) -> DataFrame:
        return frame.withColumns({"shard": jump_hash(hashed, shards), "_slice": F.pmod(F.xxhash64(F.col(key), F.lit("slice")), F.lit(slices))})

    rows = rows.drop("shard", "slot", "grown_shard")
    sizes = placed(rows.select(key)).groupBy("shard", "_slice").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    within = Window.partitionBy("shard", "_slice").orderBy(key)
    numbered = placed(rows).withColumn("_place", F.row_number().over(within)).join(first, ["shard", "_slice"])
    return numbered.select(
        *(numbered[c] for c in rows.columns),
        "shard",
        (F.col("_first") + F.col("_place") - 1).alias("slot"),
        jump_hash(hashed, shards + 1).alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder in 24 shards: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    ``size`` is the text's UTF-8 bytes (null: none) plus 8; ``text_crc32`` is null for a null text.
    ``law`` is ``key``: the doc_id and the number of shards alone decide the shard.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
