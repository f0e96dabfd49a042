"""Web archives in the WARC format, written by Spark and read back in splits of any size.

A reader that starts in the middle of a file cannot trust the record magic it
finds, since a payload may hold the same bytes.  So every split lists candidate
records with the offset where each one's successor must start, and only the
chain of successors that starts at the file's beginning is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.session import delete_folder, materialize, new_folder

MAGIC = "WARC/1.1\r\n"
BLANK = "\r\n\r\n"
MIN_REVISIT_BYTES = 0
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32 (32 characters)."""
    digits = F.sha1(data)
    quads = [F.lpad(F.conv(F.substring(digits, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.upper(F.concat(*quads)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_records(pages: DataFrame, path: str, at_least: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) as WARC files under ``path``.

    Of equal payloads of ``at_least`` bytes or more, the one with the smallest page_id is a
    ``response``; the others are ``revisit`` records, which hold its id and no payload.  A null
    payload is empty.  Line breaks in a URL are escaped.  Only page ids and digests are
    shuffled; payloads go straight to the files unless the table of revisits is too large to
    broadcast.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    slim = pages.select("page_id", F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("size"))
    slim = materialize(slim.where(F.col("size") >= at_least), "digests")
    first = slim.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    # Written first, so that the join reads a plain table and can split a payload that most pages share.
    first = materialize(first, "shared-payloads")
    revisits = materialize(slim.join(first, "digest").where("page_id <> original").select("page_id", "original").distinct(), "revisits")

    url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    is_copy = F.col("original").isNotNull()
    header = F.concat(
        F.lit(MAGIC),
        F.lit("WARC-Type: "), F.when(is_copy, "revisit").otherwise("response"),
        F.concat(F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.coalesce(F.concat(F.lit("\r\nWARC-Target-URI: "), url), F.lit("")),
        F.lit("\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), base32_sha1(payload.cast("binary")),
        F.coalesce(F.concat(F.lit(f"\r\nWARC-Profile: {IDENTICAL}\r\nWARC-Refers-To: <urn:page:"), F.col("original").cast("string"), F.lit(">")), F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
    )
    stored = F.when(is_copy, "").otherwise(payload)
    record = F.concat(header, F.octet_length(stored).cast("string"), F.lit(BLANK), stored)
    joined = pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
    joined.select(record.alias("value")).write.option("lineSep", BLANK).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The stretches between two magics: file, split, place in the split, offset of the magic before, and bytes."""
    rows = spark.read.option("lineSep", MAGIC).text(path)
    place = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value").cast("binary")
    head = F.substring_index("value", BLANK, 1)
    begin = F.octet_length(head) + 4
    size = F.expr("try_cast(regexp_extract(head, '(?i)(?:^|\n)Content-Length: *([0-9]+)', 1) as long)")
    seen = (
        rows.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), head.alias("head"))
        .withColumn("size", size)
        .select(
            "file", "split", "place", "head", "size",
            F.octet_length(value).cast("long").alias("bytes"),
            begin.cast("long").alias("begin"),
            base32_sha1(F.substr(value, begin + 1, F.coalesce(F.col("size"), F.lit(0)).cast("int"))).alias("digest"),
        )
    )
    seen = materialize(seen, "segments")
    step = F.col("bytes") + len(MAGIC)
    splits = seen.groupBy("file", "split").agg(F.sum(step).alias("length"))
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("earlier"))
    inside = seen.withColumn("inside", F.coalesce(F.sum(step).over(place), F.lit(0)))
    return inside.join(splits, ["file", "split"]).withColumn("offset", F.col("earlier") + F.col("inside") - len(MAGIC)).drop("earlier", "inside")


def _exits(group: pd.DataFrame) -> pd.DataFrame:
    """For each candidate of a split, the first offset beyond the split that its chain leads to."""
    group = group.sort_values("offset")
    known: dict[int, int] = {}
    for offset, after in zip(group["offset"].to_numpy()[::-1], group["next"].to_numpy()[::-1]):
        known[offset] = known.get(after, after)
    return group.assign(exit=[known[offset] for offset in group["offset"]])[["file", "split", "offset", "next", "exit"]]


def _follow(entries: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
    """The records of a split on a chain that starts at one of its entries."""
    after, reached = dict(zip(group["offset"], group["next"])), set()
    for offset in entries["offset"]:
        while offset in after and offset not in reached:
            reached.add(offset)
            offset = after[offset]
    return pd.DataFrame({"file": group["file"].iloc[:1].repeat(len(reached)).to_numpy(), "offset": np.array(sorted(reached), np.int64)})


def verified_offsets(candidates: DataFrame) -> DataFrame:
    """The candidates (``file, split, offset, next``) that are reachable from their file's first byte.

    Chains are first followed inside each split, then by pointer jumping between splits: each
    round doubles the distance that a pointer spans, so a file of n splits takes about log n rounds.
    """
    chains = materialize(candidates.groupBy("file", "split").applyInPandas(_exits, "file string, split long, offset long, next long, exit long"), "chains")
    doors = chains.select("file", F.col("exit").alias("offset")).distinct()
    start = chains.where("offset = 0").select("file", "offset")
    jumps = chains.join(doors.unionByName(start).distinct(), ["file", "offset"]).select("file", "offset", "exit")
    reached, count = materialize(start, "reached"), -1
    while (now := reached.count()) != count:
        count, jumps = now, materialize(jumps, "jumps")
        landed = reached.join(jumps, ["file", "offset"]).select("file", F.col("exit").alias("offset"))
        reached = materialize(reached.unionByName(landed).distinct(), "reached")
        further = jumps.select("file", F.col("offset").alias("exit"), F.col("exit").alias("further"))
        jumps = jumps.join(further, ["file", "exit"]).select("file", "offset", F.col("further").alias("exit"))
    entries = materialize(reached.join(chains.select("file", "split", "offset"), ["file", "offset"]), "entries")
    return entries.groupBy("file", "split").cogroup(chains.groupBy("file", "split")).applyInPandas(_follow, "file string, offset long")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files under ``path``.

    Returns ``file, offset, record_id, record_type, refers_to, payload_bytes, payload_digest``;
    bytes and digest are those of the stored payload.  A payload that holds the record magic is
    put together from its stretches before it is measured.
    """
    segments = materialize(_segments(spark, path), "offsets")
    after = F.col("offset") + len(MAGIC) + F.col("begin") + F.col("size") + len(BLANK)
    found = segments.where("offset >= 0 and size is not null").withColumn("next", after)
    records = materialize(found.join(verified_offsets(found.select("file", "split", "offset", "next")), ["file", "offset"]), "records")

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", f"(?i)(?:^|\n){name}: *<?([^>\r\n]*)", 1), F.lit(""))

    split_up = records.where(F.col("begin") + F.col("size") > F.col("bytes"))
    stretches = segments.select("file", "split", "place", F.col("offset").alias("at"))
    needed = stretches.join(split_up.select("file", "offset", "next"), "file").where("at >= offset and at < next")
    texts = spark.read.option("lineSep", MAGIC).text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place")
    )
    parts = texts.join(materialize(needed, "stretches"), ["file", "split", "place"]).groupBy("file", "offset")
    whole = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), MAGIC)
    joined = parts.agg(whole.alias("whole")).join(split_up.select("file", "offset", "begin", "size"), ["file", "offset"])
    mended = joined.select("file", "offset", base32_sha1(F.substr(F.col("whole").cast("binary"), F.col("begin").cast("int") + 1, F.col("size").cast("int"))).alias("mended"))
    return records.join(mended, ["file", "offset"], "left").select(
        "file", "offset", field("WARC-Record-ID").alias("record_id"), field("WARC-Type").alias("record_type"), field("WARC-Refers-To").alias("refers_to"),
        F.col("size").alias("payload_bytes"), F.coalesce("mended", "digest").alias("payload_digest"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages of a folder and read the archive back.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``; for a revisit,
    bytes and digest are those of the response it refers to.
    """
    path = new_folder(spark, "archive")
    write_records(spark.read.parquet(f"{folder}/pages.parquet"), path)
    number = lambda name: F.expr(f"try_cast(substring_index({name}, ':', -1) as long)")
    records = materialize(read_records(spark, path).withColumns({"page_id": number("record_id"), "refers_to": number("refers_to")}), "archived")
    delete_folder(spark, path)
    originals = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("full"), F.col("payload_digest").alias("full_digest"))
    originals = materialize(originals.dropDuplicates(["refers_to"]), "originals")
    return records.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("full", "payload_bytes").alias("payload_bytes"), F.coalesce("full_digest", "payload_digest").alias("payload_digest"), "record_type", "refers_to"
    )
