"""Byte-level BPE over a whole corpus, encoding every distinct word once.

Texts are cut into blocks.  A block sends out its distinct words, one packed row
per hash bucket, so that they meet the same words of other blocks in a shuffle,
and keeps for each text the sequence of its words' places in the block.  Each
distinct word is encoded once, its token ids return to the blocks, and the
sequences are filled in by position.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm import text

# Published split pattern of the rank files: contractions, letters, digits, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 4 << 20
KNOWN_WORDS = 1 << 18
BETWEEN = b"\xff"  # no UTF-8 text holds this byte


def read_ranks(path: str) -> bytes:
    """A rank file's content; its size is that of the vocabulary, so it travels with the tasks."""
    return Path(path).read_bytes()


def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


@lru_cache(1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=_tokens(ranks), special_tokens={})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, list[int], np.ndarray, list[str]]]:
    """Per block of texts: its name, doc_ids, words per text, the place of every word, the distinct words.

    The name holds a checksum of the texts, so blocks of two reads match only if both saw the same.
    """
    find, part, number = regex.compile(SPLIT).findall, TaskContext.get().partitionId(), 0
    for batch in batches:
        for first, last, data, offsets in text.pieces(batch.column(1), BLOCK_BYTES):
            places: defaultdict[str, int] = defaultdict(count().__next__)
            sequence, counts = [], []
            for begin, end in zip(offsets, offsets[1:]):
                found = find(data[begin:end].tobytes().decode())
                counts.append(len(found))
                sequence.append(np.fromiter(map(places.__getitem__, found), np.uint32, len(found)))
            name = f"{part}-{number}-{xxhash.xxh64_hexdigest(data)}"
            number += 1
            yield name, batch.column(0)[first:last], counts, np.concatenate(sequence), list(places)


def _packed(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers as their number and their compressed byte planes."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return len(values).to_bytes(4, "little") + (pa.compress(planes, "zstd", asbytes=True) if len(values) else b"")


def _unpacked(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:4], "little")
    if not size:
        return np.zeros(0, "<u4")
    planes = np.frombuffer(pa.decompress(data[4:], 4 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()


def _buckets(words: list[str], count: int) -> np.ndarray:
    """The hash bucket (0 to ``count`` - 1) of every word."""
    column = pa.array(words, pa.string())
    for _, _, data, offsets in text.pieces(column, 1 << 31):
        return (text.RangeHasher(data)(offsets[:-1], offsets[1:]) % np.uint64(count)).astype(np.int64)
    return np.zeros(0, np.int64)


def encode(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, little-endian unsigned 32-bit integers.

    With ``decoded``, the tasks that have the ids also turn them back into bytes, as :func:`decode` does,
    which saves a second Python worker beside each.

    Each match of the split pattern is encoded by itself and no special tokens are made.  Null
    and empty texts have no ids.  ``docs`` is read twice and must give the same rows in the same
    order, as a stored table does; a block that differs stops the job.  There are as many word
    buckets as shuffle partitions, so the words spread over more tasks as that setting grows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    slim = docs.select("doc_id", "text")
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, _, _, _, found in _blocks(batches):
            bucket = _buckets(found, buckets)
            edges = np.searchsorted(np.sort(bucket), np.arange(buckets + 1))
            ordered = [found[k].encode() for k in np.argsort(bucket, kind="stable")]
            used = np.flatnonzero(np.diff(edges))
            packed = [BETWEEN.join(ordered[edges[k] : edges[k + 1]]) for k in used]
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used.astype(np.int32)), pa.array(packed, pa.binary())], ["block", "bucket", "words"])

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, ids, counts, sequence, found in _blocks(batches):
            row = {"block": [name], "doc_ids": pa.array([ids.to_pylist()], pa.list_(ids.type)), "counts": pa.array([counts], pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(row | {"buckets": [_packed(_buckets(found, buckets))], "sequence": [_packed(sequence)]})

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, known = _encoding(ranks), {}
        for batch in batches:
            sizes, codes = [], []
            for packed in batch.column(2).to_pylist():
                found = packed.split(BETWEEN)
                if len(known) > KNOWN_WORDS:
                    known.clear()  # bounds the memory; a word met again is encoded again
                for word in found:
                    if word not in known:
                        known[word] = array("I", encoding.encode_ordinary(word.decode())).tobytes()
                ids = [known[word] for word in found]
                sizes.append(_packed(np.fromiter(map(len, ids), np.uint32, len(ids)) // 4))
                codes.append(_packed(np.frombuffer(b"".join(ids), np.uint32)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.binary()), pa.array(codes, pa.binary())], ["block", "bucket", "sizes", "ids"])

    def fill_in(blocks: pa.Table, codes: pa.Table) -> pa.Table:
        codes, texts_of = codes.sort_by("bucket"), _decoder(ranks) if decoded else None
        sizes, flat = (np.concatenate([np.zeros(0, "<u4"), *map(_unpacked, codes.column(name).to_pylist())]) for name in ("sizes", "ids"))
        parts = []
        for row in blocks.to_pylist():
            place = np.argsort(_unpacked(row["buckets"]), kind="stable")
            if len(place) != len(sizes):
                raise RuntimeError(f"block {row['block']}: the two reads of the texts differ")
            length, start = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
            length[place], start[place] = sizes, np.cumsum(sizes, dtype=np.int64) - sizes
            texts = _texts(row["counts"], _unpacked(row["sequence"]), length, start, flat)
            part = {"doc_id": pa.array(row["doc_ids"], blocks.schema.field("doc_ids").type.value_type), "ids": pa.array(texts, pa.binary())}
            parts.append(pa.table(part | ({"decoded": pa.array(map(texts_of, texts), pa.binary())} if decoded else {})))
        text.release_memory()
        return pa.concat_tables(parts)

    encoded = slim.mapInArrow(distinct_words, "block string, bucket int, words binary").repartition("bucket").mapInArrow(encode_words, "block string, bucket int, sizes binary, ids binary")
    texts = slim.mapInArrow(sequences, f"block string, doc_ids array<{kind}>, counts array<int>, buckets binary, sequence binary")
    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(fill_in, f"doc_id {kind}, ids binary" + ", decoded binary" * decoded)


def _texts(counts: list[int], sequence: np.ndarray, length: np.ndarray, start: np.ndarray, flat: np.ndarray) -> list[bytes]:
    """Replace every word's place by the word's token ids, ``flat[start : start + length]``, and cut the result into texts."""
    size = length[sequence]
    before = np.concatenate([[0], np.cumsum(size)])
    ids = flat[np.repeat(start[sequence] - before[:-1], size) + np.arange(before[-1])]
    edges = before[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
    return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]


@lru_cache(1)
def _decoder(ranks: bytes) -> Callable[[bytes], bytes]:
    """Looks up the bytes of a text's ids in the token table."""
    by_rank = dict(map(reversed, _tokens(ranks).items()))
    table = np.array([by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], object)
    return lambda ids: b"".join(table[np.frombuffer(ids, "<u4")])


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``: the bytes of the ids' tokens, looked up in the token table."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", pa.array(map(_decoder(ranks), batch.column(1).to_pylist()), pa.binary()))

    return encoded.select("doc_id", "ids").mapInArrow(look_up, f"doc_id {kind}, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``vocabulary`` is the folder with the rank file, by default the one named by TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks, decoded=True)
    count = F.floor(F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", count.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
