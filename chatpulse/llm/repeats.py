"""Exact removal of long repeated byte strings with a run-length positional BWT.

A string of 400 bytes contains at least one anchor: the smallest hash among its
32-byte strings.  Equal strings have the same anchor at the same place, so only
the surroundings of anchors that occur more than once need an index.  These are
aligned at the anchor and their Burrows-Wheeler transform is built column by
column.  Matches carry on inside its runs and are cut only at run ends, where
the start of each match is sampled anew; the match statistics of every
surrounding text follow from the starts.

Where very many texts share a half of the surroundings, as with a common notice,
no task holds them together: their strings are counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import text
from chatpulse.session import materialize

LENGTH = 400
SEED_BYTES = 32
BLOCK_CONTEXTS = 16_384
STRIDE = 25
OUTSIDE = 0xFF  # no UTF-8 text holds this byte


def _window_extreme(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values, from running extremes within blocks."""
    padded = np.full(-(-len(values) // width) * width, fill, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = pick.accumulate(blocks, 1).ravel()
    back = pick.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return pick(back[:count], ahead[width - 1 : width - 1 + count])


class Anchors:
    """Anchors of a piece: row, position in the row, hashes of the surroundings and of their halves."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.length, width = length, length - SEED_BYTES + 1
        self.data, self.place = data, np.zeros(0, np.int64)
        if len(data) >= length:
            hasher = self.hasher = text.RangeHasher(data)
            seeds = text.mix((hasher.sums[SEED_BYTES:] - hasher.sums[:-SEED_BYTES]) * hasher.shift[: len(data) - SEED_BYTES + 1]) | np.uint64(1)
            least = _window_extreme(seeds, width, np.minimum, 2**64 - 1)
            for edge in offsets[1:-1]:
                least[max(0, edge - length + 1) : edge] = 0
            edged = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
            self.place = np.flatnonzero(_window_extreme(edged, width, np.maximum, 0) == seeds)
        self.row = np.searchsorted(offsets, self.place, "right") - 1
        self.begin, self.end = offsets[self.row], offsets[self.row + 1]
        if len(self.place):
            first, last = np.maximum(self.place - width + 1, self.begin), np.minimum(self.place + length, self.end)
            half = length // 2
            self.whole = text.mix(hasher(first, last) + (self.place - first).astype(np.uint64)).view(np.int64)
            left, right = self.place + SEED_BYTES - half, self.place + half
            self.halves = [hasher(np.maximum(left, self.begin), self.place + SEED_BYTES), text.mix(hasher(self.place, np.minimum(right, self.end)) + np.uint64(1))]
        else:
            self.whole, self.halves = np.zeros(0, np.int64), [np.zeros(0, np.uint64)] * 2

    def surroundings(self, chosen: np.ndarray) -> np.ndarray:
        """The aligned texts around the chosen anchors, one per line."""
        at = self.place[chosen, None] + np.arange(SEED_BYTES - self.length, self.length)
        inside = (at >= self.begin[chosen, None]) & (at < self.end[chosen, None])
        return np.where(inside, self.data[np.where(inside, at, 0)], np.uint8(OUTSIDE))

    def strings(self, chosen: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Anchor and start of every string of ``length`` bytes that holds the left or the right half of an anchor chosen for it."""
        half = self.length // 2
        lowest = (SEED_BYTES - self.length, half - self.length)
        parts = [(np.repeat(at, self.length - half + 1), (self.place[at, None] + low + np.arange(self.length - half + 1)).ravel()) for at, low in zip(chosen, lowest)]
        anchor, start = (np.concatenate(p) for p in zip(*parts))
        inside = (start >= self.begin[anchor]) & (start + self.length <= self.end[anchor])
        return anchor[inside], start[inside]


def repeated_ends(lines: np.ndarray, length: int) -> np.ndarray:
    """For aligned texts (one per line): whether the ``length`` bytes up to each column also end there in another line."""
    count, columns = lines.shape
    order, start = np.arange(count), np.zeros(count, np.int16)
    found = np.zeros((columns, count), bool)
    for column, values in enumerate(np.ascontiguousarray(lines.T)):
        transform = values[order]
        moved = np.argsort(transform, kind="stable")
        before, now = moved[:-1], moved[1:]
        fresh = np.empty(count, np.int16)
        fresh[0], fresh[1:] = column + 1, start[now]
        new_symbol = transform[now] != transform[before]
        fresh[1:][new_symbol] = column + 1
        heads = np.flatnonzero((now != before + 1) & ~new_symbol)
        if len(heads):
            edges = np.column_stack([before[heads] + 1, now[heads] + 1]).ravel()
            fresh[heads + 1] = np.maximum.reduceat(np.append(start, np.int16(0)), edges)[::2]
        order, start = order[moved], fresh
        if column + 1 >= length:
            long = np.flatnonzero(column + 1 - start >= length)
            found[column, order[long]] = True
            found[column, order[long - 1]] = True
    return found.T


def _match(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings in anchors' surroundings, which arrive sorted by ``half``."""

    def flush(table: pa.Table) -> pa.RecordBatch:
        spots = text.spot(table.column("doc_id").fill_null(-1).to_numpy(), table.column("place").to_numpy())
        table = table.take(pa.array(np.unique(spots, return_index=True)[1]))  # a text can come once for each half
        lines = np.frombuffer(b"".join(table.column("around").to_pylist()), np.uint8).reshape(table.num_rows, -1)
        ends = repeated_ends(lines, length)
        inside = lines != OUTSIDE
        ends &= inside
        ends[:, length - 1 :] &= inside[:, : inside.shape[1] - length + 1]
        step = np.diff(np.pad(ends, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (line, first), (_, last) = np.nonzero(step == 1), np.nonzero(step == -1)
        shift = table.column("place").to_numpy()[line] + SEED_BYTES - length
        spans = [table.column("doc_id").combine_chunks().take(pa.array(line)), pa.array(shift + first - length + 1), pa.array(shift + last)]
        return pa.RecordBatch.from_arrays(spans, ["doc_id", "begin", "end"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= BLOCK_CONTEXTS:
            table = pa.Table.from_batches(held)
            half = table.column("half").to_numpy()
            cut = int(np.searchsorted(half, half[-1]))
            if cut:
                yield flush(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
    if held and sum(b.num_rows for b in held):
        yield flush(pa.Table.from_batches(held))


def _common_strings(slim: DataFrame, length: int, spots: text.HashFilter, common: text.HashFilter) -> DataFrame:
    """Spans ``doc_id, begin, end`` of repeated strings that hold a half of surroundings in ``common``, counted by hash.

    Strings that start within 25 bytes share a core.  The cores are counted first, so that only strings whose core repeats are.
    """

    def hashed(cores: text.HashFilter | None) -> DataFrame:
        def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, _, data, offsets in text.pieces(batch.column(1)):
                    found = Anchors(data, offsets, length)
                    ids = batch.column(0).take(pa.array(first + found.row))
                    wanted = spots(text.spot(ids.fill_null(-1).to_numpy(), found.place - found.begin))
                    chosen = [np.flatnonzero(wanted & common(half)) for half in found.halves]
                    if not sum(map(len, chosen)):
                        continue
                    anchor, start = found.strings(chosen)
                    core, size = start + (found.place[anchor] - start) % STRIDE, length - STRIDE + 1
                    if cores:
                        repeated = cores(found.hasher(core, core + size))
                        anchor, core, size = anchor[repeated], start[repeated], length
                    core, one = np.unique(core, return_index=True)
                    anchor = anchor[one]
                    place = core - found.begin[anchor]
                    ids = ids.take(pa.array(anchor))
                    spot = text.spot(ids.fill_null(-1).to_numpy(), place)
                    columns = [found.hasher(core, core + size).view(np.int64), spot.view(np.int64), ids, place]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["string", "spot", "doc_id", "begin"])

        return slim.mapInArrow(compute, "string long, spot long, doc_id long, begin long")

    def repeated(strings: DataFrame) -> DataFrame:
        places = strings.groupBy("string").agg(F.min("spot").alias("low"), F.max("spot").alias("high"))
        return materialize(places.where("low <> high").select("string"), "repeated-strings")

    strings = materialize(hashed(text.HashFilter(repeated(hashed(None)), "string")), "strings")
    return strings.join(repeated(strings), "string").select("doc_id", "begin", (F.col("begin") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte spans ``doc_id, begin, end`` of ``docs`` (``doc_id, text``) whose strings of ``length`` bytes start elsewhere too.

    Spans may overlap; together they cover exactly the bytes of all repeated strings.  Strings
    lie within one text.  Null and short texts have none.  Texts that share a doc_id share spans.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text.pieces(batch.column(1)):
                found = Anchors(data, offsets, length)
                ids = batch.column(0).take(pa.array(first + found.row))
                place = found.place - found.begin
                columns = [ids, place, text.spot(ids.fill_null(-1).to_numpy(), place).view(np.int64), found.whole, *(h.view(np.int64) for h in found.halves)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "place", "spot", "whole", "left", "right"])

    anchors = materialize(slim.mapInArrow(anchored, "doc_id long, place long, spot long, whole long, left long, right long"), "anchors")
    wholes = materialize(anchors.groupBy("whole").agg(F.min("spot").alias("spot"), F.min("left").alias("left"), F.min("right").alias("right"), F.count("*").alias("copies")), "surroundings")
    halves = wholes.select("spot", "copies", F.explode(F.array("left", "right")).alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("texts"), F.sum("copies").alias("places")).where("texts > 1").select("half", "places")
    needed = materialize(halves.select("spot", "half").join(materialize(shared, "halves"), "half"), "shared-halves")
    crowded = needed.where(F.col("places") > BLOCK_CONTEXTS)
    spots, keys, common = text.HashFilter(needed, "spot"), text.HashFilter(needed, "half"), text.HashFilter(crowded, "half")

    def surrounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text.pieces(batch.column(1)):
                found = Anchors(data, offsets, length)
                ids = batch.column(0).take(pa.array(first + found.row))
                place = found.place - found.begin
                wanted = spots(text.spot(ids.fill_null(-1).to_numpy(), place))
                for half in found.halves:
                    chosen = np.flatnonzero(wanted & keys(half) & ~common(half))
                    for part in np.array_split(chosen, len(chosen) // 4096 + 1):
                        around = pa.array([line.tobytes() for line in found.surroundings(part)], pa.binary())
                        yield pa.RecordBatch.from_arrays([pa.array(half[part].view(np.int64)), ids.take(pa.array(part)), pa.array(place[part]), around], ["half", "doc_id", "place", "around"])

    texts = slim.mapInArrow(surrounded, "half long, doc_id long, place long, around binary")
    partial = texts.repartition("half").sortWithinPartitions("half").mapInArrow(lambda rows: _match(rows, length), "doc_id long, begin long, end long")
    copies = anchors.join(wholes.where("copies > 1").select("whole"), "whole").select(
        "doc_id", F.greatest(F.lit(0), F.col("place") + SEED_BYTES - length).alias("begin"), (F.col("place") + length).alias("end")
    )
    spans = copies.unionByName(partial)
    return spans.unionByName(_common_strings(slim, length, spots, common)) if common.words.any() else spans


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every repeated string of ``length`` bytes out of every text, all copies alike.

    Returns ``doc_id, n_bytes, spans`` (the maximal removed runs as ``begin, end``) and ``kept``,
    the remaining bytes.  Whether a string repeats is judged on the input.
    """
    spans = repeated_spans(docs, length).distinct()
    grouped = materialize(spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans")), "repeated-spans")
    slim = docs.select("doc_id", "text").join(grouped, "doc_id", "left")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, runs, kept = [], [], []
            for value, found in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer((value.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int32)
                if found.is_valid:
                    pairs = found.values.flatten()
                    np.add.at(edges, np.minimum(pairs[0].to_numpy(), len(data)), 1)
                    np.add.at(edges, np.minimum(pairs[1].to_numpy(), len(data)), -1)
                gone = np.cumsum(edges[:-1]) > 0
                step = np.diff(np.pad(gone, 1).astype(np.int8))
                sizes.append(len(data))
                runs.append([{"begin": int(a), "end": int(b)} for a, b in zip(np.flatnonzero(step == 1), np.flatnonzero(step == -1))])
                kept.append(data[~gone].tobytes())
            out = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(runs, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "n_bytes", "spans", "kept"])

    return slim.mapInArrow(cut, f"doc_id {kind}, n_bytes long, spans array<struct<begin:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated 400-byte strings cut out of all documents: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
