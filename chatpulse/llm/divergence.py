"""How the sources of a language differ in their vocabulary.

Every source of a language gets smoothed term shares, in billionths.  Sources are
compared with each other by the sum of absolute differences, and with their language
by the terms that they use more than the language as a whole.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.llm import text
from chatpulse.session import materialize

MIN_DOCUMENTS = 30
TOP_TERMS = 50
PRIOR = 5
HELD_TERMS = 1 << 18
STRETCH = 1 << 20
CELLS = 1 << 22
COUNTS = "lang string, source string, term string, count long, docs long"

# Terms are runs of ASCII letters and of bytes beyond ASCII; every other byte becomes a space.
_TERM_BYTES = np.full(256, 0x20, np.uint8)
_TERM_BYTES[0x41:0x5B] = _TERM_BYTES[0x61:0x7B] = np.arange(0x61, 0x7B)
_TERM_BYTES[0x80:] = np.arange(0x80, 0x100)


def _terms(data: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, one stretch after another, so that a very long text is never held as a list."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + STRETCH)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of every term and documents that hold it: ``lang, source, term, count, docs``.

    Tasks send out partial counts whenever they hold ``HELD_TERMS`` terms, so rows repeat.
    """

    def partial(groups: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, held) in groups.items():
            columns = [[lang] * len(total), [source] * len(total), pa.array(total, pa.binary()).cast(pa.string()), list(total.values()), [held[term] for term in total]]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))], ["lang", "source", "term", "count", "docs"])
        groups.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            names = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
            for first, last, data, offsets in text.pieces(batch.column(2)):
                flat = _TERM_BYTES.take(data).tobytes()
                for name, start, end in zip(names[first:last], offsets, offsets[1:]):
                    (total, held), seen = groups[name], set()
                    for found in _terms(flat[start:end]):
                        total.update(found)
                        seen.update(found)
                    held.update(seen)
                if sum(len(total) for total, _ in groups.values()) > HELD_TERMS:
                    yield from partial(groups)
        yield from partial(groups)

    return docs.select("lang", "source", "text").mapInArrow(count, COUNTS)


def shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * count / total), in steps of three digits that stay exact for totals up to 9 * 10**15."""
    share = np.zeros(np.broadcast(count, total).shape, np.int64)
    for _ in range(3):
        count = count * 1000
        share = share * 1000 + count // total
        count = count % total
    return share + 1


def _distances(groups: dict[str, tuple[list[str], np.ndarray]]):
    """Task function: partial sums of absolute share differences between the sources of each language."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                names, totals = groups[lang]
                lists = batch.column(1).filter(pc.equal(langs.indices, code))
                found = sums.setdefault(lang, np.zeros((len(names), len(names)), np.int64))
                for start in range(0, len(lists), max(1, CELLS // len(names))):
                    part = lists[start : start + max(1, CELLS // len(names))]
                    used, term = part.flatten(), pc.list_parent_indices(part).to_numpy()
                    count = np.full((len(part), len(names)), PRIOR, np.int64)
                    count[term, pc.index_in(used.field("source"), pa.array(names, pa.string())).to_numpy()] += used.field("count").to_numpy()
                    share = shares(count, totals)
                    for one in range(len(names)):
                        found[one] += np.abs(share - share[:, one : one + 1]).sum(0)
        for lang, found in sums.items():
            names = pa.array(groups[lang][0], pa.string())
            for one, row in enumerate(found):
                others = np.flatnonzero(np.arange(len(row)) != one)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(others), pa.string()), pa.array([names[one].as_py()] * len(others), pa.string()), names.take(pa.array(others)), pa.array(row[others])], ["lang", "source", "item", "value"])

    return compare


def skyband(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Rows that fewer than ``k`` others dominate: by a higher or equal count, a lower or equal total and an earlier term.

    A row that ``k`` rows dominate is also dominated by ``k`` rows of the band, so the band of
    two bands is that of all their rows.
    """
    rows = rows.sort_values("term", ignore_index=True)
    count, total = rows["count"].to_numpy(), rows["total"].to_numpy()
    band = np.zeros(0, np.int64)
    for start in range(0, len(rows), 512):
        block = np.arange(start, min(start + 512, len(rows)))
        before = np.concatenate([band, block])
        better = (count[before, None] >= count[block]) & (total[before, None] <= total[block]) & (before[:, None] < block)
        band = np.concatenate([band, block[better.sum(0) < k]])
    return rows.iloc[band]


def _candidates(k: int):
    """Task function: the skyband of each source's terms within a partition."""

    def prune(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands = {}
        for frame in frames:
            for name, rows in frame.groupby(["lang", "source"], sort=False):
                bands[name] = skyband(pd.concat([bands[name], rows]) if name in bands else rows, k)
        yield from bands.values()

    return prune


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Each source's distance to the language's other sources and its own typical terms.

    Returns ``lang, source, part, item, value, rank``.  With ``part`` = ``pair``, ``item`` is another source
    and ``value`` the sum over all kept terms of the two shares' difference; with ``term``, it is one of the
    ``top`` terms whose share in the source exceeds that in the language most, by ``value``.  Kept are the
    terms in at least ``min_documents`` documents of the language.  Ties go to the item that is first
    in UTF-8 order.

    Null languages, sources and texts are ''.  A source without kept terms still has distances, 0 if
    its language has no kept term.  Repeated rows count again.  No documents, no rows.

    The driver receives one row per language and source.  That is less than the result, which has
    one per pair of them.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counted = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    kept = counted.groupBy("lang", "term").agg(F.sum("count").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "count")).alias("sources"))
    kept = materialize(kept.where(F.col("docs") >= min_documents).drop("docs"), "kept-terms")
    used = kept.select("lang", "term", "total", F.inline("sources"))

    languages = kept.groupBy("lang").agg((F.sum("total") + PRIOR * F.count("*")).alias("lang_total"), F.count("*").alias("terms"))
    sizes = used.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = materialize(groups.select("lang", "source", "lang_total", (F.coalesce("size", F.lit(0)) + PRIOR * F.col("terms")).alias("source_total")), "sources")

    known = groups.where("lang_total is not null").toPandas().groupby("lang")
    per_lang = {lang: (rows["source"].tolist(), rows["source_total"].to_numpy(np.int64)) for lang, rows in known}
    none = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item").withColumn("value", F.lit(0).cast("long"))
    partial = kept.select("lang", "sources").mapInArrow(_distances(per_lang), "lang string, source string, item string, value long")
    pairs = none.unionByName(partial).groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))

    share = lambda count, total: F.expr(f"1 + (1000000000BD * ({count} + {PRIOR})) div {total}")
    candidates = used.select("lang", "source", "term", "count", "total").mapInPandas(_candidates(top), "lang string, source string, term string, count long, total long")
    above = candidates.join(groups, ["lang", "source"]).withColumn("value", share("count", "source_total") - share("total", "lang_total")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", F.row_number().over(order).alias("rank")]
    terms = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value").select(*columns).where(F.col("rank") <= top)
    return pairs.select(*columns).unionByName(terms)


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence audit of all documents of a folder."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
