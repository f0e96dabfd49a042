"""Removal of repeated passages: MinHash banding of paragraphs, exact runs of words, one copy kept.

A paragraph here is a stretch of text up to a line break or the end of a
sentence.  Banding finds paragraphs that are alike.  A passage copied word for
word is found wherever it begins and ends, also without any sentence end: every
run of 12 words that occurs earlier counts, so copies are cut to their true ends.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.llm import text
from chatpulse.llm.components import connected_components
from chatpulse.session import discard, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BAND_ROWS = 2
RECALL = 0.99
MIN_PASSAGE_WORDS = 12
BLOCK_MEMBERS = 1024
COMPARED_HASHES = 1 << 20
SEED_WORDS = 6
STRETCH_RUNS = 32

_SENTENCE_ENDS = np.isin(np.arange(256), np.frombuffer(b".?", np.uint8))


def bands_needed(similarity: float = MIN_SIMILARITY, rows: int = BAND_ROWS, recall: float = RECALL) -> int:
    """The fewest bands of ``rows`` minima with which a pair of that similarity collides with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


class Paragraphs:
    """The paragraphs of a piece that have at least one shingle, with their shingles' hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        found = text.words(text.lower(data), offsets)
        size = len(found.start)
        breaks = np.concatenate([[0], np.cumsum(data == 10)])
        gap = np.ones(size, bool)
        gap[1:] = (found.row[1:] != found.row[:-1]) | _SENTENCE_ENDS[data[found.end[:-1] - 1]] | (breaks[found.start[1:]] > breaks[found.end[:-1]])
        first = np.flatnonzero(gap)
        words = np.diff(np.append(first, size))
        first, words = first[words >= SHINGLE_WORDS], words[words >= SHINGLE_WORDS]
        self.row, self.words, self.begin, self.end = found.row[first], words, found.start[first], found.end[first + words - 1]
        self.word = first - np.searchsorted(found.row, self.row)
        inner = text.Words(found.start, found.end, np.cumsum(gap), found.hash)
        shingles, at = text.ngrams(inner, SHINGLE_WORDS)
        self.shingles = shingles
        self.first = np.searchsorted(at, first)
        self.count = words - SHINGLE_WORDS + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text.mix(found.hash + text.mix(np.arange(size, dtype=np.uint64) - np.repeat(np.flatnonzero(gap), np.diff(np.append(np.flatnonzero(gap), size))).astype(np.uint64))))])
        self.content = text.mix(sums[first + words] - sums[first]).view(np.int64)

    def bands(self, count: int) -> np.ndarray:
        """One hash per band of each paragraph's shingle minima."""
        out = np.zeros((len(self.first), count), np.uint64)
        for k in range(count * BAND_ROWS):
            salted = (self.shingles ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93)
            out[:, k // BAND_ROWS] = text.mix(out[:, k // BAND_ROWS] + np.minimum.reduceat(salted, self.first) + np.uint64(k + 1)) if len(self.first) else 0
        return out


class Runs:
    """All runs of 12 words of a piece, dealt into stretches that begin where the words themselves say so.

    Equal runs have the same seed, the smallest hash among their six-word strings.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        found = text.words(text.lower(data), offsets)
        self.run, at = text.ngrams(found, MIN_PASSAGE_WORDS)
        self.row = found.row[at]
        self.word = at - np.searchsorted(found.row, self.row)
        self.begin, self.end = found.start[at], found.end[at + MIN_PASSAGE_WORDS - 1]
        strings, where = text.ngrams(found, SEED_WORDS)
        seeds = np.zeros(len(found.hash), np.uint64)
        seeds[where] = strings
        self.seed, self.seed_at = seeds[at], at.copy()
        for k in range(1, MIN_PASSAGE_WORDS - SEED_WORDS + 1):
            less = seeds[at + k] < self.seed
            self.seed[less], self.seed_at[less] = seeds[at[less] + k], at[less] + k
        opens = seeds[at] % np.uint64(STRETCH_RUNS) == 0
        opens[:1] = True
        opens[1:] |= self.row[1:] != self.row[:-1]
        self.first = np.flatnonzero(opens)
        self.last = np.append(self.first[1:], len(at))[: len(self.first)] - 1
        self.stretch = np.cumsum(opens) - 1
        inner = text.mix((np.arange(len(at)) - self.first[self.stretch]).astype(np.uint64))
        self.content = text.mix(np.add.reduceat(text.mix(self.run + inner), self.first)) if len(at) else self.run

    def spots(self, ids: pa.Array) -> np.ndarray:
        """A hash of each stretch's document and place."""
        return text.spot(ids.take(pa.array(self.row[self.first])).fill_null(-1).to_numpy(), self.word[self.first])


def _per_piece(rows: DataFrame, make, schema: str, kind: type = Paragraphs) -> DataFrame:
    """Apply ``make(ids, found, offsets)`` to what ``kind`` finds in every piece of the (doc_id, text) rows; it returns the output columns."""
    names = [part.split()[0] for part in schema.split(", ")]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text.pieces(batch.column(1)):
                yield pa.RecordBatch.from_arrays(make(batch.column(0)[first:last], kind(data, offsets), offsets), names)

    return rows.select("doc_id", "text").mapInArrow(compute, schema)


def _located(docs: DataFrame) -> DataFrame:
    """Every paragraph of five words or more: document, number of its first word, byte range, words, and a hash of its words."""

    def make(ids, found, offsets):
        shift = offsets[found.row]
        numbers = [found.word, found.begin - shift, found.end - shift, found.words]
        return [ids.take(pa.array(found.row)), *(pa.array(n.astype(np.int32)) for n in numbers), pa.array(found.content)]

    return _per_piece(docs, make, "doc_id long, word int, begin int, end int, words int, content long")


def _banded(docs: DataFrame, count: int, wanted: text.HashFilter | None = None) -> DataFrame:
    """``band, content``: each different paragraph of a piece under each of its bands, or those that may be wanted."""

    def make(ids, found, offsets):
        _, one = np.unique(found.content, return_index=True)
        band, content = found.bands(count)[one].ravel(), np.repeat(found.content[one], count)
        keep = wanted(band) if wanted else slice(None)
        return [pa.array(band[keep].view(np.int64)), pa.array(content[keep])]

    return _per_piece(docs, make, "band long, content long")


def _shingled(docs: DataFrame, wanted: text.HashFilter) -> DataFrame:
    """``content, shingles`` (sorted, distinct) of the paragraphs that may be wanted."""

    def make(ids, found, offsets):
        _, one = np.unique(found.content, return_index=True)
        one = one[wanted(found.content[one].view(np.uint64))]
        sets = [np.unique(found.shingles[found.first[k] : found.first[k] + found.count[k]]).view(np.int64) for k in one]
        return [pa.array(found.content[one]), pa.array(sets, pa.list_(pa.int64()))]

    return _per_piece(docs, make, "content long, shingles array<long>").groupBy("content").agg(F.first("shingles").alias("shingles"))


def _near(pairs: np.ndarray, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Whether each pair of sets has the least similarity; ``members`` holds a sorted hash of every (set, shingle)."""
    left, right = pairs
    ends = np.cumsum(sizes[left])
    which = np.repeat(np.arange(len(left)), sizes[left])
    at = np.arange(len(which)) - (ends - sizes[left])[which] + starts[left][which]
    wanted = text.mix(flat[at] + text.mix(right[which].astype(np.uint64)))
    found = members[np.minimum(np.searchsorted(members, wanted), len(members) - 1)] == wanted
    both = np.bincount(which[found], minlength=len(left))
    return both >= MIN_SIMILARITY * (sizes[left] + sizes[right] - both)


def _connect(label: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Give both sides of every pair the same label, the smallest of their component."""
    while len(apart := np.flatnonzero(label[pairs[0]] != label[pairs[1]])):
        sides = label[pairs[:, apart]]
        np.minimum.at(label, sides.max(0), sides.min(0))
        while (label[label] != label).any():
            label = label[label]
    return label


def similar_pairs(group: np.ndarray, flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Pairs that connect all similar sets of the same group, directly or through others.

    ``flat`` holds the sets' hashes one after the other, each set sorted.  Similar sets share one of
    their few smallest hashes, so only sets that do are compared, and only while they are not connected.
    """
    starts, number = np.cumsum(sizes) - sizes, np.arange(len(sizes))
    members = np.sort(text.mix(flat + text.mix(np.repeat(number, sizes).astype(np.uint64))))
    smallest = sizes - np.ceil(MIN_SIMILARITY * sizes - 1e-6).astype(np.int64) + 1
    owner = np.repeat(number, smallest)
    at = starts[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(smallest) - smallest, smallest)
    key = text.mix(flat[at] + text.mix(group[owner].astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    key, owner = key[order], owner[order]
    label, links, here, step = number.copy(), [np.zeros((2, 0), np.int64)], np.arange(len(key)), 1
    while len(here := here[here + step < len(key)]) and len(here := here[key[here] == key[here + step]]):
        pairs = np.stack([owner[here], owner[here + step]])
        low, high = np.sort(sizes[pairs], axis=0)
        pairs = pairs[:, (label[pairs[0]] != label[pairs[1]]) & (low >= MIN_SIMILARITY * high)]
        for part in np.split(pairs, np.flatnonzero(np.diff(np.cumsum(sizes[pairs[0]]) // COMPARED_HASHES)) + 1, axis=1):
            links.append(part[:, _near(part, flat, starts, sizes, members)])
            label = _connect(label, links[-1])
        step += 1
    return np.concatenate(links, axis=1)


def _links_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the similar members of every block pair; the rows of a block pair follow each other."""
    rest = None
    for batch in itertools.chain(batches, [None]):
        parts = [part for part in (rest, batch) if part is not None and part.num_rows]
        if not parts:
            continue
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        keys = np.stack([rows.column(k).to_numpy().astype(np.int64) for k in range(3)])
        group = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))])
        ready = rows.num_rows if batch is None else int(np.searchsorted(group, group[-1]))
        rest = rows.slice(ready)
        if ready:
            sets, content = rows.column(4).slice(0, ready), rows.column(3).to_numpy()
            sizes = np.diff(sets.offsets.to_numpy()).astype(np.int64)
            links = similar_pairs(group[:ready], sets.flatten().to_numpy().view(np.uint64), sizes)
            yield pa.RecordBatch.from_arrays([pa.array(content[side]) for side in links], ["a", "b"])


def similar_paragraphs(docs: DataFrame) -> DataFrame:
    """Links ``a, b`` between the content hashes of different paragraphs with a shingle similarity of 0.8 or more.

    A first reading finds the bands that hold different paragraphs, a second one only their members.
    Paragraphs that collide in a band are first compared with the smallest hash of the band.
    Where all of them are similar to it, they are connected and the band is done.  In the other
    bands all members that share one of their smallest hashes are compared, in blocks of bounded size,
    so no link between components is lost.
    """
    count = bands_needed()
    extremes = _banded(docs, count).groupBy("band").agg(F.min("content").alias("centre"), F.max("content").alias("last"))
    shared = materialize(extremes.where("centre < last").select("band", "centre"), "bands")
    colliding = materialize(_banded(docs, count, text.HashFilter(shared, "band")).distinct().join(shared, "band"), "colliding")
    stars = colliding.where("content <> centre").select(F.col("centre").alias("a"), F.col("content").alias("b")).distinct()
    sets = materialize(_shingled(docs, text.HashFilter(colliding, "content")), "shingles")
    left, right = (sets.select(F.col("content").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    both = F.size(F.array_intersect("of_a", "of_b"))
    near = both >= MIN_SIMILARITY * (F.size("of_a") + F.size("of_b") - both)
    checked = materialize(stars.join(left, "a").join(right, "b").select("a", "b", near.alias("near")), "checked")
    far = checked.where("not near").select(F.col("a").alias("centre"), F.col("b").alias("content"))
    crowded = colliding.groupBy("band").agg(F.count("*").alias("members"))
    open_bands = colliding.join(far, ["centre", "content"]).select("band").distinct().join(crowded, "band").join(colliding.select("band", "content"), "band")
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("content"), blocks).cast("int")
    spread = open_bands.where("members > 2").select("band", "content", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    groups = spread.select("band", "content", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).join(sets, "content")
    place = ["band", "low", "high"]
    more = groups.select(*place, "content", "shingles").repartition(*place).sortWithinPartitions(*place).mapInArrow(_links_within, "a long, b long")
    return checked.where("near").select("a", "b").unionByName(more)


def _repeats_in_row(hashes: np.ndarray, row: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Whether each of these runs, in order of place, also occurs 12 words or more before in its own document."""
    _, first, which = np.unique(text.mix(hashes + text.mix(row.astype(np.uint64))), return_index=True, return_inverse=True)
    return word >= word[first][which] + MIN_PASSAGE_WORDS


def _later_copies(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``kept_doc_id``, the first document with the same key, and ``again``: whether the row is not the copy to keep."""
    first = rows.groupBy(key).agg(F.min("doc_id").alias("kept_doc_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    again = F.col("within") | F.coalesce(F.col("doc_id") != F.col("kept_doc_id"), F.lit(False))
    joined = rows.join(materialize(first, "first-copies"), key, "left")
    return joined.select(*(c for c in rows.columns if c != "within"), "kept_doc_id", again.alias("again"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """All runs of 12 words that occur earlier: ``doc_id, word, begin, end, words, kept_doc_id``; neighbouring ones can come as one row.

    Stretches that are equal as a whole are settled first.  Of the others, only runs whose seed
    occurs in two places are compared, so text that occurs once costs little.
    """

    def spans(ids, found, offsets, first, last):
        shift = offsets[found.row[first]]
        numbers = [found.word[first], found.begin[first] - shift, found.end[last] - shift, last - first + MIN_PASSAGE_WORDS]
        return [ids.take(pa.array(found.row[first])), *(pa.array(n.astype(np.int32)) for n in numbers)]

    def within(found, hashes, first):
        return pa.array(_repeats_in_row(hashes, found.row[first], found.word[first]))

    def stretches(ids, found, offsets):
        return [pa.array(found.content.view(np.int64)), pa.array(found.spots(ids).view(np.int64)), *spans(ids, found, offsets, found.first, found.last), within(found, found.content, found.first)]

    place = "doc_id long, word int, begin int, end int, words int, within boolean"
    found = materialize(_per_piece(docs, stretches, f"content long, spot long, {place}", Runs), "stretches")
    whole = materialize(_later_copies(found, "content"), "stretch-copies")
    discard(found)
    unsettled = text.HashFilter(whole.where("not again"), "spot")

    def seeds(ids, found, offsets):
        at = np.flatnonzero(unsettled(found.spots(ids))[found.stretch])
        one = at[np.unique(found.seed_at[at], return_index=True)[1]]
        seed, places = np.unique(found.seed[one], return_counts=True)
        return [pa.array(seed.view(np.int64)), pa.array(places)]

    counted = _per_piece(docs, seeds, "seed long, places long", Runs).groupBy("seed").agg(F.sum("places").alias("places"))
    shared = text.HashFilter(materialize(counted.where("places > 1").select("seed"), "seeds"), "seed")

    def runs(ids, found, offsets):
        at = np.flatnonzero(unsettled(found.spots(ids))[found.stretch])
        at = at[shared(found.seed[at])]
        return [pa.array(found.run[at].view(np.int64)), *spans(ids, found, offsets, at, at), within(found, found.run[at], at)]

    single = _later_copies(materialize(_per_piece(docs, runs, f"run long, {place}", Runs), "runs"), "run")
    return whole.where("again").drop("content", "spot", "again").unionByName(single.where("again").drop("run", "again"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The passages to remove from ``docs`` (``doc_id, text``) so that one copy of each remains.

    Returns ``doc_id, begin, end`` (bytes in the UTF-8 text), ``words`` and ``kept_doc_id``, the
    document that has the first of its parts.  A part is a run of 12 words that occurs earlier,
    ignoring the case of A-Z, or a paragraph whose words are those of an earlier one or similar at
    0.8 or more on five-word shingles; groups of paragraphs are closed over such links.  Earlier
    means by doc_id and place, so every word removed for a run is kept where it first occurs.
    Touching parts form one passage, and only passages of 12 words or more are removed, so that
    short common sentences stay.  Null texts have none.
    """
    found = materialize(_located(docs), "paragraphs")
    groups = connected_components(similar_paragraphs(docs)).select(F.col("node").alias("content"), "component")
    named = found.join(groups, "content", "left").select("doc_id", "word", "begin", "end", "words", F.coalesce("component", "content").alias("component"))
    named = materialize(named, "grouped-paragraphs")
    discard(found)
    first = named.groupBy("component").agg(F.min(F.struct("doc_id", "begin")).alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    again = named.join(first, "component").where(F.struct("doc_id", "begin") != F.col("kept")).select("doc_id", "word", "begin", "end", "words", F.col("kept.doc_id").alias("kept_doc_id"))
    parts = again.unionByName(repeated_runs(docs)).withColumn("after", F.col("word") + F.col("words"))
    order = Window.partitionBy("doc_id").orderBy("word", "after")
    reached = F.max("after").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("word") > reached, F.lit(True))
    joined = parts.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    words = (F.max("after") - F.min("word")).cast("long").alias("words")
    passages = joined.groupBy("doc_id", "passage").agg(F.min("begin").alias("begin"), F.max("end").alias("end"), words, F.min_by("kept_doc_id", "word").alias("kept_doc_id"))
    return passages.where(F.col("words") >= MIN_PASSAGE_WORDS).drop("passage")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; every document stays, if only with an empty text."""
    spans_name = "cuts" + "_" * max(map(len, docs.columns))  # longer than any column's name
    cuts = repeated_passages(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias(spans_name))
    joined = docs.join(materialize(cuts, "cuts"), "doc_id", "left")
    place = joined.columns.index("text")
    schema = joined.drop(spans_name).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for k, spans in enumerate(batch.column(len(joined_columns) - 1).to_pylist()):
                if spans and texts[k]:
                    data, at, parts = texts[k].encode(), 0, []
                    for span in spans:
                        parts.append(data[at : span["begin"]])
                        at = span["end"]
                    texts[k] = b"".join([*parts, data[at:]]).decode()
            yield batch.set_column(place, "text", pa.array(texts, pa.string())).select(joined_columns[:-1])

    joined_columns = joined.columns
    return joined.mapInArrow(cut, schema).select(docs.columns)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages in all documents of a folder: ``doc_id, begin, end, words, kept_doc_id``."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
