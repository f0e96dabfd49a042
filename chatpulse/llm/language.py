"""Language identification by a bidirectional gated recurrent network over bytes.

The network is trained in numpy by backpropagation through time on a bounded
sample of labelled snippets, and labels every byte position of a text.  A
document's probabilities are the means over its positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatpulse.llm import text

UNKNOWN = "und"
SNIPPETS_PER_LANGUAGE = 1500
SNIPPET_CHARS = 80
SLICES = 256
HIDDEN = 6
STEPS = 200
BATCH = 192
LEARNING_RATE = 0.03
WINDOW = 128
PIECE = 1 << 18


class Direction(NamedTuple):
    """Weights of one reading direction; the columns hold update gate, reset gate and candidate."""

    byte: np.ndarray
    state: np.ndarray
    out: np.ndarray


class Model(NamedTuple):
    """A trained network: forward and backward weights, output bias and the languages it knows."""

    ahead: Direction
    back: Direction
    bias: np.ndarray
    languages: list[str]


def _run(w: Direction, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """States after each byte of ``rows`` (time, batch), and what the backward pass needs."""
    state = np.zeros((rows.shape[1], HIDDEN), np.float32)
    states, saved = np.empty((len(rows), *state.shape), np.float32), []
    for t, row in enumerate(rows):
        seen, own = w.byte[row], state @ w.state
        gates = 1 / (1 + np.exp(-(seen[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])))
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        candidate = np.tanh(seen[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        saved.append((state, update, reset, candidate, own[:, 2 * HIDDEN :]))
        state = states[t] = candidate + update * (state - candidate)
    return states, saved


def _gradient(w: Direction, rows: np.ndarray, saved: list, towards: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the byte and state weights, given those of the states (time, batch, hidden)."""
    by_byte, by_state = np.zeros_like(w.byte), np.zeros_like(w.state)
    later = np.zeros_like(towards[0])
    for t in range(len(rows) - 1, -1, -1):
        state, update, reset, candidate, own = saved[t]
        now = towards[t] + later
        inner = now * (1 - update) * (1 - candidate**2)
        gates = np.hstack([now * (state - candidate) * update * (1 - update), inner * own * reset * (1 - reset)])
        back = np.hstack([gates, inner * reset])
        np.add.at(by_byte, rows[t], np.hstack([gates, inner]))
        by_state += state.T @ back
        later = now * update + back @ w.state.T
    return by_byte, by_state


def train(snippets: list[bytes], labels: list[str], seed: int = 5) -> Model:
    """Fit the network with Adam on snippets of equal weight; every position is asked for the snippet's language."""
    languages, target = np.unique(labels, return_inverse=True)
    rng, size = np.random.default_rng(seed), len(languages)
    shapes = [(256, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN), (HIDDEN, size)] * 2 + [(size,)]
    weights = [rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    width = min(SNIPPET_CHARS, max(map(len, snippets)))
    grid = np.stack([np.frombuffer((s * (width // len(s) + 1))[:width], np.uint8) for s in snippets])
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(grid), BATCH)
        rows = grid[chosen].T
        ahead, back = Direction(*weights[:3]), Direction(*weights[3:6])
        (forward, saved), (reverse, saved_back) = _run(ahead, rows), _run(back, rows[::-1])
        logits = forward @ ahead.out + reverse[::-1] @ back.out + weights[6]
        wrong = np.exp(logits - logits.max(-1, keepdims=True))
        wrong /= wrong.sum(-1, keepdims=True)
        wrong[:, np.arange(BATCH), target[chosen]] -= 1
        wrong /= rows.size
        gradients = [
            *_gradient(ahead, rows, saved, wrong @ ahead.out.T), np.einsum("tbh,tbc->hc", forward, wrong),
            *_gradient(back, rows[::-1], saved_back, (wrong @ back.out.T)[::-1]), np.einsum("tbh,tbc->hc", reverse[::-1], wrong),
            wrong.sum((0, 1)),
        ]
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= LEARNING_RATE * min(1, 2 * (1 - step / STEPS)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(Direction(*weights[:3]), Direction(*weights[3:6]), weights[6], languages.tolist())


def _halved(w: Direction) -> Direction:
    """Weights with the gates' inputs halved, since a sigmoid is a tanh of half its input."""
    scale = np.repeat(np.float32([0.5, 0.5, 1]), HIDDEN)
    return Direction(w.byte * scale, w.state * scale, w.out)


def _add_logits(w: Direction, rows: np.ndarray, logits: np.ndarray) -> None:
    state = np.zeros((rows.shape[1], HIDDEN), np.float32)
    for t in range(len(rows)):
        seen, own = w.byte.take(rows[t], 0), state @ w.state
        gates = np.tanh(seen[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN]) * np.float32(0.5) + np.float32(0.5)
        candidate = np.tanh(seen[:, 2 * HIDDEN :] + gates[:, HIDDEN:] * own[:, 2 * HIDDEN :])
        state = candidate + gates[:, :HIDDEN] * (state - candidate)
        logits[t] += state @ w.out


def probabilities(model: Model, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean language probabilities over all positions of each row of a piece; rows without bytes get zeros.

    Texts are read in windows of ``WINDOW`` bytes, each a sequence of its own in both directions.
    """
    lengths = np.diff(offsets)
    windows = -(-lengths // WINDOW)
    row = np.repeat(np.arange(len(lengths)), windows)
    place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    start = offsets[row] + place * WINDOW
    size = np.minimum(WINDOW, offsets[row + 1] - start)
    total = np.zeros((len(lengths), len(model.languages)))
    ahead, back = _halved(model.ahead), _halved(model.back)
    ones = np.ones((len(model.languages), len(model.languages)), np.float32)
    order = np.argsort(-size, kind="stable")
    for first in range(0, len(order), 2048):
        part = order[first : first + 2048]
        steps = np.arange(size[part[0]])
        inside = steps[:, None] < size[part]
        at = start[part] + steps[:, None]
        mirrored = start[part] + size[part] - 1 - steps[:, None]
        logits = np.tile(model.bias, (len(steps), len(part), 1))
        _add_logits(ahead, data[np.minimum(at, len(data) - 1)], logits)
        reverse = np.zeros_like(logits)
        _add_logits(back, data[np.maximum(mirrored, 0)], reverse)
        whole = int((size[part] == len(steps)).sum())
        logits[:, :whole] += reverse[::-1, :whole]
        for k in range(whole, len(part)):
            logits[: size[part[k]], k] += reverse[: size[part[k]], k][::-1]
        chance = np.exp(np.clip(logits, -80, 80, out=logits), out=logits)
        chance /= chance @ ones
        chance[~inside] = 0
        np.add.at(total, row[part], chance.sum(0))
    return total / np.maximum(lengths, 1)[:, None]


def training_snippets(docs: DataFrame, per_language: int = SNIPPETS_PER_LANGUAGE) -> tuple[list[bytes], list[str]]:
    """A stretch of at most ``per_language`` texts of each ``lang``, from a place that a hash of the text picks.

    The texts with the smallest hashes are taken, repeated ones included.  They are first found within
    slices of the input, so that a language with most of the rows does not meet in one task.
    """
    mark = F.xxhash64("text")
    begin = (F.pmod(mark, F.greatest(F.length("text") - SNIPPET_CHARS, F.lit(1)).cast("long")) + 1).cast("int")
    slim = docs.where("lang is not null and text rlike '\\\\p{L}'").select("lang", mark.alias("mark"), F.substr("text", begin, F.lit(SNIPPET_CHARS)).alias("snippet"))
    first = slim.withColumn("slice", F.pmod(F.monotonically_increasing_id(), F.lit(SLICES)))
    for group in (["lang", "slice"], ["lang"]):
        first = first.withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("mark"))).where(F.col("place") <= per_language)
    rows = first.select("lang", "snippet").orderBy("lang", "snippet").collect()
    return [r.snippet.encode() for r in rows], [r.lang for r in rows]


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text.

    Texts that are null or have no letter get ``und`` with score 0, as do all without a model.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    slim = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    if model is None:
        return slim.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            chances = [probabilities(model, data, offsets) for _, _, data, offsets in text.pieces(batch.column(1), PIECE)]
            chance = np.concatenate(chances) if chances else np.zeros((0, len(model.languages)))
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(lettered, chance.argmax(1), len(model.languages))
            score = np.where(lettered, np.minimum(chance.max(1), 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return slim.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document: ``doc_id, held_out, lang_pred, score``.

    A quarter of the documents, chosen by a checksum of the doc_id, is held out of training.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    snippets, labels = training_snippets(docs.where(~held_out))
    found = identify(docs, train(snippets, labels) if labels else None)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
