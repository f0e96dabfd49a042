"""How a chain of quality filters interacts, for every order in which the filters could run.

A filter that runs late seems to do little when earlier ones already removed the same
documents.  The audit shows, for all orders, what each step removes and keeps, and each
filter's share averaged over the orders (its Shapley value).
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.session import materialize

FILTERS = {
    "A": "under 200 words",
    "B": "less than half of the words are distinct",
    "C": "more than 2 % of the characters are A-Z",
    "D": "holds one of # $ % & * |",
    "E": "the same text as a document with a smaller doc_id",
}
ORDERS = ["".join(order) for order in permutations(FILTERS)]


def _failed_alone(text: Column) -> Column:
    """The letters of the filters that a text fails by itself, all but E."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    return F.concat(
        F.when(F.size(words) < 200, "A").otherwise(""),
        F.when(100 * F.size(F.array_distinct(words)) < 50 * F.size(words), "B").otherwise(""),
        F.when(100 * capitals.cast("long") > 2 * F.char_length(text), "C").otherwise(""),
        F.when(text.rlike("[#$%&*|]"), "D").otherwise(""),
    )


def failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by what they fail: ``part, failed, docs, good, toxic``, at most 32 rows per part.

    All documents are first counted as copies of another one.  The document with the smallest
    doc_id of each text then moves to the count of originals, so no text's copies ever meet in
    one task.
    """
    text = F.coalesce("text", F.lit(""))
    alone = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"), _failed_alone(text).alias("failed"))
    flags = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(name) == 1), F.lit(False)).cast("int").alias(into) for name, into in (("quality", "good"), ("toxic", "toxic"))))
    judged = materialize(alone.join(flags, "doc_id", "left").na.fill(0, ["good", "toxic"]), "judged-documents")

    cell = ["part", "failed", "good", "toxic"]
    everyone = judged.groupBy(*cell).agg(F.count("*").alias("docs"))
    first = judged.groupBy("digest").agg(F.min(F.struct("doc_id", *cell)).alias("first")).select("first.*")
    originals = first.groupBy(*cell).agg(F.count("*").alias("docs"))
    copy = F.concat("failed", F.lit("E")).alias("failed")
    signed = (
        everyone.select("part", copy, "good", "toxic", "docs")
        .unionByName(originals.select("part", copy, "good", "toxic", (-F.col("docs")).alias("docs")))
        .unionByName(originals.select(*cell, "docs"))
    )
    counted = signed.groupBy("part", "failed").agg(F.sum("docs").alias("docs"), *(F.sum(F.col("docs") * F.col(name)).alias(name) for name in ("good", "toxic")))
    return counted.where("docs > 0")


def _steps(order: Column) -> Column:
    """One order of filters folded over the documents of a cell: what each of its steps does to them."""
    begin = F.struct(F.lit(False).alias("gone"), F.expr(f"cast(array() as array<{_STEP}>)").alias("steps"))

    def run(state: Column, step: Column) -> Column:
        letter = F.substr(order, step, F.lit(1))
        fails = F.contains(F.col("failed"), letter)
        removed, gone = fails & ~state["gone"], fails | state["gone"]
        amount = lambda when, column: F.when(when, F.col(column)).otherwise(F.lit(0)).cast("long")
        # A document that fails n filters is removed by each of them in one n-th of all orders.
        share = (F.lit(len(ORDERS)) / F.length("failed")).cast("long")
        done = F.struct(
            order.alias("filter_order"), step.alias("step"),
            amount(~gone, "docs").alias("kept"), amount(removed, "docs").alias("removed"), amount(fails & state["gone"], "docs").alias("redundant"),
            amount(F.col("failed") == letter, "docs").alias("unique_fails"), amount(removed, "good").alias("good_lost"), amount(removed, "toxic").alias("toxic_lost"),
            F.when(fails, F.col("docs") * share).otherwise(F.lit(0)).cast("long").alias("shapley"),
        )
        return F.struct(gone.alias("gone"), F.array_append(state["steps"], done.cast(_STEP)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), begin, run, lambda state: state["steps"])


_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
_STEP = "struct<filter_order: string, step: int, " + ", ".join(f"{name}: bigint" for name in _COUNTS) + ">"


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every step of every order of the filters, per source: ``part, filter_order, step`` and the counts.

    ``kept`` documents are left after the step and ``removed`` ones go in it; ``redundant`` ones
    fail its filter but had gone before; ``unique_fails`` fail this filter only.  ``good_lost``
    and ``toxic_lost`` are removed documents that ``labels`` (``doc_id, quality, toxic``) marks.
    ``shapley`` is the filter's ``removed`` summed over all orders.

    A null source is the part '', a null text is empty, and an empty text fails A alone.  A null
    doc_id counts as the smallest; of rows that repeat both doc_id and text one is the original.
    A document with several labels has any mark that one of them gives.  No documents, no rows.
    """
    cells = failures(docs, labels)
    orders = F.array(*map(F.lit, ORDERS))
    steps = cells.select("part", F.inline(F.flatten(F.transform(orders, _steps))))
    return steps.groupBy("part", "filter_order", "step").agg(*(F.sum(name).alias(name) for name in _COUNTS))


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The filter audit of all documents of a folder, per source."""
    return filter_interactions(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
