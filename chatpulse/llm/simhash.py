"""SimHash near-duplicate groups, linked by a self-join of the fingerprints' binary trie."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.llm.components import connected_components, local_labels
from chatpulse.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
SUBTRIE_LEAVES = 8192


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half of the shingle hashes have it.

    A-Z are lower-cased and words split at ASCII white space.  Shingles count as often as
    they occur; a text of fewer words is one shingle, a text without words has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    runs = zip(*(found[k:] for k in range(shingle))) if len(found) >= shingle else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), HASH_SEED) for run in runs], ">u8")
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[first : first + (1 << 16)].view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint long")


def trie_pairs(left: np.ndarray, right: np.ndarray | None, budget: int, depth: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sorted distinct 64-bit values that differ in at most ``budget`` bits.

    Walks both binary tries together from ``depth`` down.  A pair of nodes carries the number
    of bits its paths differ in and is dropped once that exceeds the budget.  Without ``right``
    the trie is joined with itself, each pair once.
    """
    own = right is None
    sides = [left] if own else [left, right]
    nodes = [np.unique(x >> np.uint64(BITS - depth)) if depth else np.zeros(min(1, len(x)), np.uint64) for x in sides]
    roots = [len(n) for n in nodes]
    a, b = (np.arange(roots[0]), np.arange(roots[0])) if own else (x.ravel() for x in np.indices((roots[0], roots[1])))
    bits = np.bitwise_count(nodes[0][a] ^ nodes[-1][b])
    keep = bits <= budget
    a, b, bits = a[keep], b[keep], bits[keep]
    for level in range(depth, BITS):
        child = []
        for k, values in enumerate(sides):
            below = np.unique(values >> np.uint64(BITS - 1 - level))
            place = np.full((len(nodes[k]), 2), -1)
            place[np.searchsorted(nodes[k], below >> np.uint64(1)), (below & np.uint64(1)).astype(np.int64)] = np.arange(len(below))
            nodes[k] = below
            child.append(place)
        steps = []
        for x in (0, 1):
            for y in (0, 1):
                chosen = np.flatnonzero((bits + (x != y) <= budget) & ((a != b) | (x <= y) if own else True))
                next_a, next_b = child[0][a[chosen], x], child[-1][b[chosen], y]
                real = (next_a >= 0) & (next_b >= 0)
                steps.append((next_a[real], next_b[real], bits[chosen][real] + np.uint8(x != y)))
        a, b, bits = (np.concatenate(parts) for parts in zip(*steps))
    if own:
        a, b = a[a != b], b[a != b]
    return a, b


def near_links(prints: DataFrame, distinct: int, budget: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fingerprint`` values within ``budget`` bits of each other.

    The trie is cut at a depth that leaves about ``SUBTRIE_LEAVES`` values under a node.  Each
    pair of nodes still within the budget is one group, which holds both subtries and joins
    them in memory.  Of the pairs found, a group returns only links that connect the same
    values, so the output is linear in its input however dense a group of copies is.
    """
    depth = max(0, math.ceil(math.log2(max(1, distinct) / SUBTRIE_LEAVES)))
    flips = [sum(1 << bit for bit in chosen) for chosen in _choices(depth, budget)]
    node = F.shiftrightunsigned("fingerprint", BITS - depth) if depth else F.lit(0).cast("long")
    spread = prints.select("fingerprint", node.alias("node"), F.explode(F.array(*(F.lit(x).cast("long") for x in flips))).alias("flip"))
    other = F.col("node").bitwiseXOR(F.col("flip"))
    pairs = spread.select("fingerprint", F.least("node", other).alias("low"), F.greatest("node", other).alias("high"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        low, high = np.uint64(group["low"].iloc[0]), np.uint64(group["high"].iloc[0])
        values = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        if low == high:
            a, b = trie_pairs(values, None, budget, depth)
        else:
            split = int(np.searchsorted(values, high << np.uint64(BITS - depth)))
            a, b = trie_pairs(values[:split], values[split:], budget, depth)
            b = b + split
        label = local_labels(a, b, len(values)) if len(a) else np.arange(len(values))
        linked = np.flatnonzero(label != np.arange(len(values)))
        signed = values.view(np.int64)
        return pd.DataFrame({"a": signed[linked], "b": signed[label[linked]]})

    return pairs.groupBy("low", "high").applyInPandas(join, "a long, b long")


def _choices(width: int, most: int) -> list[tuple[int, ...]]:
    from itertools import combinations

    return [chosen for size in range(min(width, most) + 1) for chosen in combinations(range(width), size)]


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, budget: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id, fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id of the group (null if all its ids are null).  Documents without words
    share fingerprint 0 and are linked like any others.  Copies share one fingerprint and are
    joined as one value.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    values = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprint-values")
    groups = connected_components(near_links(values, values.count(), budget))
    labelled = values.join(groups, values["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    named = labelled.join(labelled.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder: ``doc_id, fingerprint, component_id``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
