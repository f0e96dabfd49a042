"""Repeat memory for streams, kept as a small table beside the checkpoints.

The continuous form of :func:`chatpulse.operators.repeats.flag_repeats`.  Every
micro-batch is judged by that same function, together with the event times that
earlier micro-batches left behind, so a burst split over micro-batches or
restarts is judged as in one run, and a busy sender is split by time.

The memory expires by event time only: times further than ``memory_ms`` behind
the newest one are forgotten.  However long a stream was stopped, it goes on with
what it knew.  No row is dropped for being late; one that lies further
behind than the memory reaches may pass as a burst start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.operators.repeats import flag_repeats
from chatpulse.session import delete_folder, list_names
from chatpulse.streaming.sinks import BatchWriter, append_missing

MEMORY_MS = 600_000


def flag_batches(table: str, memory: str, sender: str, t: str, order: list[str], duration_ms: int, memory_ms: int = MEMORY_MS) -> BatchWriter:
    """A ``foreachBatch`` writer adding each row with ``is_repeat`` to ``table``, partitioned by ``batch``.

    ``order`` names the columns that give the arrival order within a micro-batch and identify its rows.
    ``memory`` is a folder with one table of (sender, time) per micro-batch: what was known before it.
    A micro-batch replayed after a failure finds the same memory and adds just the rows that are missing.
    ``memory_ms`` must be at least the duration.
    """
    if memory_ms < duration_ms:
        raise ValueError("the memory must reach back at least one repeat duration")
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kinds = f"{sender} {batch.schema[sender].dataType.simpleString()}, {t} bigint"
        known = [int(name) for name in list_names(spark, memory) if int(name) <= batch_id]
        before = spark.read.schema(kinds).parquet(f"{memory}/{max(known)}") if known else spark.createDataFrame([], kinds)

        rows = batch.withColumn("_arrival", F.struct(F.lit(1).alias("batch"), *order))
        earlier = before.withColumn("_arrival", F.struct(F.lit(0).alias("batch"), *(F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in order)))
        flagged = flag_repeats(rows.unionByName(earlier, allowMissingColumns=True), F.col(sender), t, "_arrival", duration_ms)
        append_missing(flagged.where("_arrival.batch = 1").drop("_arrival"), table, order, batch_id)

        times = batch.select(sender, t).where(F.col(sender).isNotNull()).unionByName(before)
        newest = times.agg(F.max(t)).first()[0] or 0
        times.where(F.col(t) >= newest - memory_ms).distinct().write.mode("append").parquet(f"{memory}/{batch_id + 1}")
        written.append(batch_id + 1)
        while written[0] < batch_id:  # only the current micro-batch can be replayed
            delete_folder(spark, f"{memory}/{written.pop(0)}")

    return write
