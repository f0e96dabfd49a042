"""Quality filter by importance resampling.

Hashed n-gram models are fitted on texts known to be good and on the whole
corpus.  A text's importance weight is the ratio of its probabilities under
them; adding Gumbel noise to the log weights and keeping the k largest sums
draws k texts without replacement in proportion to their weights.

There are two such pairs of models.  Runs of five bytes see single words that
good texts never use, in all their endings; only their ratios below one half
count, as a few bad words would otherwise be outweighed by the good text around
them.  Words and pairs of words see texts that are no prose at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.llm import text
from chatpulse.session import materialize

BYTE_RUN = 5
BYTE_BUCKET_BITS = 20
WORD_BUCKET_BITS = 16
BYTE_BUCKETS = 1 << BYTE_BUCKET_BITS
BUCKETS = BYTE_BUCKETS + (2 << WORD_BUCKET_BITS)
BYTE_PRIOR, WORD_PRIOR = 2, 5
HIGHEST_BYTE_RATIO = 0.5
WORD_SHARE = 0.3
STANDARD_LENGTH = 10_000
TARGET_DOCUMENTS = 20_000
LOST_TARGET_SHARE = 0.002
HISTOGRAM_BINS = 1024


def _byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of five bytes within a row, and its row."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data), "<u8", padded, strides=(1,))
    buckets = ((eight << np.uint64(64 - 8 * BYTE_RUN)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BYTE_BUCKET_BITS)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    whole = np.arange(BYTE_RUN, len(data) + BYTE_RUN) <= offsets[1:][row]
    return buckets[whole].astype(np.int64), row[whole]


def _features(column: pa.Array) -> Iterator[tuple[int, int, tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]]:
    """Per piece: first row, end row, and (buckets, rows within the piece) of its byte runs and of its words and word pairs."""
    for first, last, data, offsets in text.pieces(column):
        data = text.lower(data)
        found = text.words(data, offsets)
        pairs, at = text.ngrams(found, 2)
        shift = np.uint64(64 - WORD_BUCKET_BITS)
        single, double = ((x >> shift).astype(np.int64) + BYTE_BUCKETS for x in (text.mix(found.hash), pairs))
        wording = np.concatenate([single, double + (1 << WORD_BUCKET_BITS)]), np.concatenate([found.row, found.row[at]])
        yield first, last, _byte_runs(data, offsets), wording


def target_sample(labels: DataFrame, size: int = TARGET_DOCUMENTS) -> list[int]:
    """Ids of at most ``size`` documents labelled as good and not toxic, chosen by a hash of the id."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    return [row.doc_id for row in good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size).collect()]


def fit_weights(docs: DataFrame, target_ids: list[int]) -> np.ndarray:
    """Log ratio of each n-gram bucket's share in the target texts to its share in all texts.

    Counts cover every document.  Each task sends at most one row per bucket.  The prior
    draws ratios towards 1 where the target texts are too few to expect the bucket in them.
    """
    known = np.sort(np.array(target_ids, np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            ids = batch.column(0).fill_null(-(2**63)).to_numpy(zero_copy_only=False)
            chosen = np.isin(ids, known)
            for first, last, *families in _features(batch.column(1)):
                for buckets, row in families:
                    every += np.bincount(buckets, minlength=BUCKETS)
                    target += np.bincount(buckets[chosen[first:last][row]], minlength=BUCKETS)
        seen = np.flatnonzero(every)
        yield pa.RecordBatch.from_pydict({"bucket": seen.astype(np.int32), "every": every[seen], "target": target[seen]})

    counted = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "bucket int, every long, target long")
    rows = counted.groupBy("bucket").agg(F.sum("every").alias("every"), F.sum("target").alias("target")).toArrow()
    every, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    every[rows["bucket"].to_numpy()] = rows["every"].to_numpy()
    target[rows["bucket"].to_numpy()] = rows["target"].to_numpy()
    weights = np.zeros(BUCKETS)
    for family, prior in ((slice(0, BYTE_BUCKETS), BYTE_PRIOR), (slice(BYTE_BUCKETS, BUCKETS), WORD_PRIOR)):
        expected = every[family] * (target[family].sum() / max(1, every[family].sum()))
        weights[family] = np.log((target[family] + prior) / (expected + prior))
    spelling = weights[:BYTE_BUCKETS]
    spelling[spelling > np.log(HIGHEST_BYTE_RATIO)] = 0
    return weights


def _log_weights(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Log importance weight of every text, as if all had the same number of n-grams."""
    total = np.zeros(len(column))
    for first, last, *families in _features(column):
        for (buckets, row), share in zip(families, (1, WORD_SHARE)):
            count = np.maximum(1, np.bincount(row, minlength=last - first))
            total[first:last] += STANDARD_LENGTH * share * np.bincount(row, weights[buckets], last - first) / count
    return total


def with_importance(docs: DataFrame, weights: np.ndarray, above: float | None = None) -> DataFrame:
    """``docs`` with its log importance weight and its Gumbel-perturbed weight appended.

    The columns are named ``log_weight`` and ``sample_key``; columns of those names are
    replaced.  ``above`` keeps only rows whose key is at least that.  The noise is a
    function of the doc_id, so a repeated task draws the same.
    """
    docs = docs.drop("log_weight", "sample_key")
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("gumbel")), 11) + F.lit(0.5)) / F.lit(float(2**53))
    keyed = docs.withColumn("sample_key", -F.log(-F.log(uniform)))
    schema = keyed.withColumn("log_weight", F.lit(0.0)).schema
    place = keyed.columns.index("sample_key")
    at = [c.lower() for c in keyed.columns].index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = _log_weights(batch.column(at), weights)
            key = batch.column(place).to_numpy(zero_copy_only=False) + total
            out = batch.set_column(place, "sample_key", pa.array(key)).append_column("log_weight", pa.array(total))
            yield out if above is None else out.filter(pa.array(key >= above))

    return keyed.mapInArrow(score, schema)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The exact k-th largest value of a column, found by narrowing a fixed-size histogram."""
    low, high = values.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = (high - low) / HISTOGRAM_BINS
        inside = values.where(F.col(column).between(low, high))
        bins = F.least(F.lit(HISTOGRAM_BINS - 1), F.floor((F.col(column) - low) / step)) if step > 0 else F.lit(0)
        rows = inside.groupBy(bins.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for row in sorted(rows, key=lambda r: -r["bin"]):
            if row["n"] >= k:
                break
            k -= row["n"]
        if (row["low"], row["high"]) == (low, high):
            break
        low, high = row["low"], row["high"]
    return low if low == high else sorted((r[0] for r in values.where(F.col(column).between(low, high)).select(column).collect()), reverse=True)[k - 1]


def draw(docs: DataFrame, labels: DataFrame, lost: float = LOST_TARGET_SHARE) -> tuple[DataFrame, np.ndarray, float | None]:
    """Score all documents and find the smallest key of the sample: (scores, fitted weights, key; None keeps all).

    The sample size k is the number of documents whose weight reaches that of all but a
    ``lost`` share of good documents that the model has not seen: half of the good sample
    fits the model, the other half sets k.
    """
    known = target_sample(labels)
    weights = fit_weights(docs, known[::2])
    scores = materialize(with_importance(docs.select("doc_id", "text"), weights).select("doc_id", "log_weight", "sample_key"), "importance")
    unseen = docs.sparkSession.createDataFrame([(i,) for i in known[1::2]], "doc_id long")
    limit = scores.join(unseen, "doc_id", "left_semi").agg(F.percentile("log_weight", F.lit(lost))).first()[0]
    k = scores.where(F.col("log_weight") >= limit).count() if limit is not None else 0
    return scores, weights, kth_largest(scores, "sample_key", k) if k else None


def resample(docs: DataFrame, labels: DataFrame, lost: float = LOST_TARGET_SHARE) -> DataFrame:
    """The documents drawn by importance resampling, with all their columns, ``log_weight`` and ``sample_key``.

    Null and empty texts have weight 1 (log 0) and compete like others.  Rows that repeat an
    id and a text stand or fall together.  Without good labels, or without documents,
    everything is kept.
    """
    _, weights, above = draw(docs, labels, lost)
    return with_importance(docs, weights, above)


def sampled_documents(spark, folder: str) -> DataFrame:
    """Documents of a folder that the quality filter keeps: ``doc_id, log_weight, sample_key``."""
    scores, _, above = draw(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return scores if above is None else scores.where(F.col("sample_key") >= above)
