"""Benchmark decontamination with spaced seeds.

A seed is a short run of words of which a fixed mask ignores some.  Equal seeds
of a test item and a document survive changed words at the ignored places; the
words around each hit are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import text
from chatpulse.session import materialize

# However a fifth of 8 to 13 aligned words is changed, one of these fits between the changes.
MASKS = ("111011", "1110011", "1101011")
OVERLAP_WORDS = 13
MIN_SIMILARITY = 0.8
MIN_ITEM_WORDS = 5
SPAN = max(map(len, MASKS))
REACH = OVERLAP_WORDS - 1
SEED_SCHEMA = "row_id long, place int, words int, seed long, around array<long>"


def whole_masks(words: int) -> list[str]:
    """Masks over a whole item of 5 to 7 words that compare at least 4 of them; any one word is ignored by some mask."""
    step = words - 4
    return ["".join("0" if first <= k < first + step else "1" for k in range(words)) for first in range(0, words, step)]


def _seeds(rows: DataFrame, key: str, masks: tuple[str, ...], known: text.HashFilter | None = None) -> DataFrame:
    """Every seed of every text with the hashes of the words around it; ``known`` keeps only possible matches.

    ``around`` starts ``REACH`` words before the seed; places outside the text are null.  Masks after
    the first ``len(MASKS)`` are for whole items: without ``known``, they read only texts of their own length.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text.pieces(batch.column(1)):
                found = text.words(text.lower(data), offsets)
                count = np.bincount(found.row, minlength=len(offsets) - 1)
                begin = np.cumsum(count) - count
                for number, mask in enumerate(masks):
                    starts = len(found.hash) - len(mask) + 1
                    if starts <= 0:
                        continue
                    value = np.full(starts, number + 1, np.uint64)
                    for k in (k for k, used in enumerate(mask) if used == "1"):
                        value = text.mix(value + found.hash[k : k + starts])
                    at = np.flatnonzero(found.row[:starts] == found.row[len(mask) - 1 :])
                    if known is not None:
                        at = at[known(value[at])]
                    elif number >= len(MASKS):
                        at = at[count[found.row[at]] == len(mask)]
                    row = found.row[at]
                    near = at[:, None] + np.arange(-REACH, SPAN + REACH)
                    inside = (near >= begin[row, None]) & (near < (begin + count)[row, None])
                    words = pa.array(found.hash.view(np.int64)[np.where(inside, near, 0)].ravel(), mask=~inside.ravel())
                    around = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * near.shape[1]), words)
                    ids = batch.column(0).take(pa.array(first + row))
                    columns = [ids, pa.array((at - begin[row]).astype(np.int32)), pa.array(count[row].astype(np.int32)), pa.array(value[at].view(np.int64)), around]
                    yield pa.RecordBatch.from_arrays(columns, ["row_id", "place", "words", "seed", "around"])

    return rows.select(F.col(key).cast("long"), "text").mapInArrow(compute, SEED_SCHEMA)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) found in ``docs`` (``doc_id, text``).

    Returns ``doc_id, item_id, first_word, last_word`` (in the document) and ``similarity``, one
    row per pair.  A passage counts if at least 80 % of 13 aligned words are equal, ignoring the case
    of A-Z; of a shorter item, 80 % of the whole item.  The masks miss no such passage.  Items of
    fewer than 5 words are too common to look for.  Null and empty texts never match.
    """
    lengths = F.size(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != ""))
    short = [r[0] for r in benchmark.select(lengths.alias("n")).where(f"n >= {MIN_ITEM_WORDS} and n <= {SPAN}").distinct().collect()]
    masks = (*MASKS, *(mask for n in sorted(short) for mask in whole_masks(n)))
    items = materialize(_seeds(benchmark, "item_id", masks).where(f"words >= {MIN_ITEM_WORDS}"), "item-seeds")
    hits = _seeds(docs, "doc_id", masks, text.HashFilter(items, "seed"))
    item = items.select("seed", F.col("row_id").alias("item_id"), F.col("place").alias("item_place"), F.col("words").alias("item_words"), F.col("around").alias("item_around"))
    pairs = hits.join(item, "seed").select("row_id", "item_id", "place", "item_words", "around", "item_around")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = SPAN + 2 * REACH
        for batch in batches:
            ours, theirs = (batch.column(k).flatten() for k in (4, 5))
            equal = ours.fill_null(0).to_numpy() == theirs.fill_null(1).to_numpy()
            sums = np.zeros((batch.num_rows, width + 1), np.int32)
            np.cumsum(equal.reshape(-1, width), 1, out=sums[:, 1:])
            needed = np.minimum(batch.column(3).to_numpy(), OVERLAP_WORDS)
            best, begin = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int32)
            for size in np.unique(needed):
                rows = np.flatnonzero(needed == size)
                same = sums[rows, size:] - sums[rows, : width + 1 - size]
                begin[rows] = same.argmax(1)
                best[rows] = same.max(1) / size
            keep = np.flatnonzero(best >= MIN_SIMILARITY)
            start = batch.column(2).to_numpy()[keep] - REACH + begin[keep]
            found = [batch.column(0).take(pa.array(keep)), batch.column(1).take(pa.array(keep)), pa.array(start), pa.array(start + needed[keep] - 1), pa.array(best[keep])]
            yield pa.RecordBatch.from_arrays(found, ["doc_id", "item_id", "first_word", "last_word", "similarity"])

    found = pairs.mapInArrow(compare, "doc_id long, item_id long, first_word int, last_word int, similarity double")
    return found.groupBy("doc_id", "item_id").agg(
        F.greatest(F.lit(0), F.min("first_word")).alias("first_word"), F.max("last_word").alias("last_word"), F.max("similarity").alias("similarity")
    )


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    return docs.join(materialize(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti").select(docs.columns)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents of a folder: ``doc_id, item_id, first_word, last_word, similarity``."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
