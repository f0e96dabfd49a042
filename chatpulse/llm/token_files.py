"""Token ids in binary files that give any token without decoding a block.

A file holds whole documents in ascending doc_id order.  Its ids are stored as directly
addressable codes: every id is cut into bytes, the lowest bytes of all ids form the first
level, and a bitmap tells which ids go on in the next level.  Counts of set bits before
every stretch of the bitmap lead from an id to its place there.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chatpulse.llm.text import release_memory
from chatpulse.llm.tokens import SPLIT
from chatpulse.session import materialize, new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END = 0
FILE_IDS = 1 << 22
REMEMBERED = 1 << 22
STRETCH = 1 << 20

_HEADER = struct.Struct("<8sQQQQQ")
_MAGIC = b"tokens1\n"
_BLOCK = 512
FILE_ROWS = "partition long, piece long, first long, doc_id long, ids binary"


# -- directly addressable codes -------------------------------------------------------------------


def pack_codes(values: np.ndarray) -> bytes:
    """Unsigned integers as levels: bytes, a bitmap of the values that go on, and set bits before each 512 of them."""
    levels = []
    while len(values):
        more = values > 0xFF
        bits = np.packbits(np.pad(more, (0, -len(more) % _BLOCK)), bitorder="little")
        before = np.cumsum(np.concatenate([[0], np.bitwise_count(bits).reshape(-1, _BLOCK // 8).sum(1, dtype=np.int64)]))
        levels += [values.astype(np.uint8).tobytes(), bits.tobytes(), before.astype("<u8").tobytes()]
        values = values[more] >> 8
    return b"".join(levels)


class Codes:
    """Reads packed values from a buffer: one at a time, or all."""

    def __init__(self, data: np.ndarray, count: int):
        self.count, self.levels = count, []
        while count:
            blocks = -(-count // _BLOCK)
            low, bits, before = count, count + blocks * _BLOCK // 8, count + blocks * _BLOCK // 8 + 8 * (blocks + 1)
            counts = data[bits:before].view("<u8")
            self.levels.append((data[:low], data[low:bits], counts))
            data, count = data[before:], int(counts[-1])

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.count:
            raise IndexError(place)
        value = 0
        for level, (low, bits, before) in enumerate(self.levels):
            value |= int(low[place]) << 8 * level
            if not bits[place >> 3] >> (place & 7) & 1:
                break
            block = place // _BLOCK
            earlier = int.from_bytes(bits[block * _BLOCK // 8 : (place >> 3) + 1].tobytes(), "little") & ((1 << place % _BLOCK) - 1)
            place = int(before[block]) + earlier.bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every value, as unsigned 32-bit integers."""
        values = np.zeros(0, "<u4")
        for low, bits, _ in reversed(self.levels):
            longer, values = values, low.astype("<u4")
            values[np.flatnonzero(np.unpackbits(bits, count=len(low), bitorder="little"))] |= longer << np.uint32(8)
        return values


class TokenFile:
    """One token file, from its bytes or a memory map: documents, their ids, and single tokens."""

    def __init__(self, data: bytes | np.ndarray):
        data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
        magic, self.partition, self.piece, nameless, docs, ids = _HEADER.unpack(data[: _HEADER.size].tobytes())
        if magic != _MAGIC:
            raise ValueError("not a token file")
        names, edges, codes = _HEADER.size, _HEADER.size + 8 * docs, _HEADER.size + 16 * docs
        self.doc_ids: list[int | None] = [None] * nameless + data[names:edges].view("<i8")[nameless:].tolist()
        self.edges = np.concatenate([[0], data[edges:codes].view("<i8")])
        self.codes = Codes(data[codes:], ids)

    def token(self, document: int, place: int) -> int:
        """The token at a place of the file's n-th document, read from a few bytes."""
        first, last = self.edges[document : document + 2]
        if not 0 <= place < last - first:
            raise IndexError(place)
        return self.codes[int(first) + place]


def _file_bytes(partition: int, piece: int, doc_ids: list[int | None], sizes: list[int], ids: bytes) -> bytes:
    names = np.array([doc_id or 0 for doc_id in doc_ids], "<i8").tobytes()
    header = _HEADER.pack(_MAGIC, partition, piece, doc_ids.count(None), len(doc_ids), len(ids) // 4)
    return header + names + np.array([*accumulate(sizes)], "<i8").tobytes() + pack_codes(np.frombuffer(ids, "<u4"))


# -- encoding -------------------------------------------------------------------------------------


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers, without special tokens.

    Byte-level BPE never merges across the matches of its split pattern, and a single space
    between two other characters always starts a match.  So texts are cut at such spaces, and of
    all matches in ``REMEMBERED`` characters the tokenizer's model sees each different one once.
    """

    def __init__(self, tokenizer: str):
        self.tokenize, self.matches = Tokenizer.from_str(tokenizer).model.tokenize, regex.compile(SPLIT).findall

    def __call__(self, text: str) -> bytes:
        return next(self.all([text]))

    def all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        waiting, size, begun = [], 0, []
        for pieces, length, last in chain.from_iterable(map(_stretches, texts)):
            waiting.append((pieces, last))
            size += length
            if size >= REMEMBERED:
                yield from self._finished(waiting, begun)
                waiting, size = [], 0
        yield from self._finished(waiting, begun)

    def _finished(self, stretches: list[tuple[pa.Array, bool]], begun: list[bytes]) -> Iterator[bytes]:
        """The texts that end in these stretches; ``begun`` holds what is known of one that doesn't yet."""
        if stretches:
            for (_, last), ids in zip(stretches, self._encoded([pieces for pieces, _ in stretches])):
                begun.append(ids)
                if last:
                    yield b"".join(begun)
                    begun.clear()

    def _encoded(self, stretches: list[pa.Array]) -> Iterator[bytes]:
        piece, pieces = _numbered(pa.concat_arrays(stretches))
        # A space and ASCII letters are one match.
        found = [[" " + part] if part.isascii() and part.isalpha() else self.matches(part[1:] if part[:1] == " " else " " + part) for part in pieces]
        match, matches = _numbered(pa.array(chain.from_iterable(found), pa.string()))
        ids, sizes = array("I"), []
        for characters in _as_characters(matches):
            tokens = self.tokenize(characters)
            sizes.append(len(tokens))
            ids.extend([token.id for token in tokens])
        ids, edges = _joined(np.frombuffer(ids, "<u4"), _edges(sizes), match)
        ids, edges = _joined(ids, edges[_edges([*map(len, found)])], piece)
        ends = edges[_edges([*map(len, stretches)])]
        return (ids[first:end].tobytes() for first, end in zip(ends, ends[1:]))


def _stretches(text: str) -> Iterator[tuple[pa.Array, int, bool]]:
    """The pieces of a text between single spaces, in stretches, with their length and whether the text ends there.

    A stretch's first piece gets a space in front, which no other piece starts with.
    """
    start = 0
    while True:
        cut = _CUT.search(text, start + STRETCH)
        end = cut.start() if cut else len(text)
        stretch = text[start:end]
        # Where no space touches other white space, the plain split cuts at the same places, only faster.
        pieces = _CUT.split(stretch) if _WIDE.search(stretch) else stretch.split(" ")
        pieces[0] = " " + pieces[0]
        yield pa.array(pieces, pa.string()), end - start, end == len(text)
        if end == len(text):
            return
        start = end


def _numbered(strings: pa.Array) -> tuple[np.ndarray, list[str]]:
    """The number of each string in a list of the different ones, and that list."""
    encoded = strings.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy(zero_copy_only=False).tolist()


def _edges(sizes: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _joined(ids: np.ndarray, edges: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``ids`` between ``edges`` put together in some order, with their new edges."""
    sizes = np.diff(edges)[order]
    joined = _edges(sizes)
    return ids[np.arange(joined[-1]) + np.repeat(edges[order] - joined[:-1], sizes)], joined


@lru_cache(1)
def _encoder(tokenizer: str) -> TextEncoder:
    """The encoder of a Python worker, kept for its next task."""
    return TextEncoder(tokenizer)


_CUT = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r" (?:\s|(?<=\s ))")  # starts with a plain space, which is quick to look for


def _byte_characters() -> dict[int, str]:
    """The published byte alphabet of byte-level BPE: printable Latin-1 bytes stand for themselves, the rest follow from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return dict(zip(plain, map(chr, plain))) | {byte: chr(256 + k) for k, byte in enumerate(others)}


_CHARACTERS = _byte_characters()


def _as_characters(words: list[str]) -> list[str]:
    """Words in the byte alphabet, translated together: the byte 0xFF, which no UTF-8 text has, keeps them apart."""
    return "\udcff".join(words).encode(errors="surrogateescape").decode("latin-1").translate(_CHARACTERS).split("\xff") if words else []


# -- writing and reading --------------------------------------------------------------------------


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = END, file_ids: int = FILE_IDS) -> None:
    """Encode every whole text, append the id ``end``, and write the ids under the new folder ``path``.

    Documents are spread over the tasks by ranges of doc_id and sorted there.  A task starts a
    new file once one holds ``file_ids`` ids; a document is never split.  Null texts are empty, so
    they hold the end id alone.  Null doc_ids come first, and rows with equal doc_ids are in the
    order of their texts.  ``tokenizer`` is the content of a tokenizer file.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = _encoder(tokenizer), array("I", [end]).tobytes()
        partition, piece = TaskContext.get().partitionId(), 0
        doc_ids, sizes, ids = [], [], bytearray()

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([_file_bytes(partition, piece, doc_ids, sizes, bytes(ids))], pa.binary())], ["content"])

        for batch in batches:
            for doc_id, found in zip(batch.column(0), encode.all(text.as_py() or "" for text in batch.column(1))):
                before = len(ids)
                ids += found + last
                doc_ids.append(doc_id.as_py())
                sizes.append((len(ids) - before) // 4)
                if len(ids) >= 4 * file_ids:
                    yield file()
                    doc_ids, sizes, ids, piece = [], [], bytearray(), piece + 1
        if doc_ids:
            yield file()
        release_memory()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The text writer puts a value's bytes into the file as they are, and one more byte after them.
    ordered.mapInArrow(pack, "content binary").select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of the token files under ``path``: ``partition, piece, first, doc_id, ids``.

    ``partition`` and ``piece`` order the files, and ``first`` is the place in its file of a
    document's first id.  ``ids`` are little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(np.frombuffer(content.as_buffer(), np.uint8))
                ids, edges, count = file.codes.all(), file.edges, len(file.doc_ids)
                texts = [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]
                columns = [pa.array(np.full(count, file.partition)), pa.array(np.full(count, file.piece)), pa.array(edges[:-1]), pa.array(file.doc_ids, pa.int64()), pa.array(texts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["partition", "piece", "first", "doc_id", "ids"])

    files = spark.read.format("binaryFile").load(path).where("length > 1")
    return files.select("content").mapInArrow(unpack, FILE_ROWS)


def with_starts(rows: DataFrame) -> DataFrame:
    """``rows`` of token files, with ``n_tokens``, and ``start``: the ids of all documents before each.

    Ids are added up per file, then over the files of a partition, then over the partitions.
    """
    files = rows.groupBy("partition", "piece").agg(F.sum("n_tokens").alias("ids"))
    partitions = files.groupBy("partition").agg(F.sum("ids").alias("ids"))
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partitions = partitions.select("partition", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("partition").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("partition", "piece", F.coalesce(F.sum("ids").over(within), F.lit(0)).alias("inside")).join(partitions, "partition")
    return rows.join(files, ["partition", "piece"]).withColumn("start", F.col("earlier") + F.col("inside") + F.col("first")).drop("earlier", "inside")


def filed_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """All documents of a folder written to token files and read back: ``doc_id, start, n_tokens, ids_crc32``.

    ``vocabulary`` is the folder with the tokenizer file, by default the one named by TOKENIZER_DIR.
    The files stay in the shared checkpoint folder.
    """
    tokenizer = Path(os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text()
    path = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    count = F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    slim = materialize(read_token_files(spark, path).select("partition", "piece", "first", "doc_id", count, F.crc32("ids").alias("ids_crc32")), "filed-documents")
    return with_starts(slim).select("doc_id", "start", "n_tokens", "ids_crc32")
