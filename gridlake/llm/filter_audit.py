"""Audit how quality filters interact, for every order in which they could run.

Five filters look for texts that are too short, repetitive, mostly capitals, full of
symbols, or copies of an earlier document.  Spark reduces the documents to counts per
part and outcome: which filters fail, and how many such documents are labelled good or
toxic.  Each part's counts form a tensor with one axis of length two (pass, fail) for
each filter.  Contracting the tensor with a vector for each axis, which selects pass,
fail or both, gives what a filter removes at any step of any order, without another
look at the documents.

Copies are told from first documents in the counts too: equal texts are merged before
they are compared, so a text that a third of all documents share is a few rows.

Defined results: a null text counts as an empty one and a null part as the empty string;
a document without an id is never the first one unless all its copies lack one; of
repeated ids one row counts as the first; repeated labels count if any of them says so;
an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT = 80  # distinct words in a hundred
MOST_CAPITALS = 10  # capitals in a hundred characters
SYMBOLS = "[#$%&*|]"
COPY = 1 << FILTERS.index("E")

MEASURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits of one number."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failing = [
        F.size(words) < LEAST_WORDS,
        100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT * F.size(words),
        100 * capitals.cast("long") > MOST_CAPITALS * F.char_length(text).cast("long"),
        text.rlike(SYMBOLS),
    ]
    return sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failing)), F.lit(0))


def outcome_counts(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """Documents per part and outcome: part, outcome (bits of the filters that fail), documents, good and toxic."""
    text = F.coalesce("text", F.lit(""))
    facts = docs.select(
        F.col("doc_id").alias("_id"), F.coalesce(part, F.lit("")).alias("part"), F.sha2(text, 256).alias("content"), text_failures(text).alias("outcome")
    )
    marks = labels.groupBy(F.col("doc_id").alias("_id")).agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    marked = facts.join(marks, "_id", "left").fillna(False, ["good", "toxic"])
    texts = marked.groupBy("content", "outcome", "part", "good", "toxic").agg(F.count("*").alias("size"), F.min("_id").alias("least"))
    earliest = Window.partitionBy("content").orderBy(F.col("least").asc_nulls_last(), "part", "good", "toxic")
    first = (F.row_number().over(earliest) == 1).cast("long")
    split = texts.select("part", "outcome", "good", "toxic", "size", first.alias("first")).select(
        "part", "good", "toxic",
        F.explode(F.array(
            F.struct("outcome", F.col("first").alias("size")),
            F.struct((F.col("outcome") + COPY).alias("outcome"), (F.col("size") - F.col("first")).alias("size")),
        )).alias("counted"),
    ).select("part", "good", "toxic", "counted.*")
    return split.groupBy("part", "outcome").agg(
        F.sum("size").alias("documents"), *[F.sum(F.when(F.col(m), F.col("size")).otherwise(0)).alias(m) for m in ("good", "toxic")]
    )


def contract(counts: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Counts under each row of choices, which select pass, fail or both on every axis."""
    return np.einsum("pkabcde,sa,sb,sc,sd,se->pks", counts, *(choices[:, i] for i in range(len(FILTERS))))


def measure(counts: np.ndarray) -> tuple[list[tuple[str, int]], dict[str, np.ndarray]]:
    """Every order and step, and the measures of all parts at each of them.

    ``counts`` has the axes part, kind of document (any, good, toxic) and one for each filter.
    """
    steps = [(order, at) for order in permutations(range(len(FILTERS))) for at in range(len(FILTERS))]

    def choose(before: tuple, here: tuple, after: tuple) -> np.ndarray:
        chosen = np.zeros((len(steps), len(FILTERS), 2), np.int64)
        for row, (order, at) in zip(chosen, steps, strict=True):
            for place, axis in enumerate(order):
                row[axis] = before if place < at else here if place == at else after
        return contract(counts, chosen)

    removed = choose(PASS, FAIL, ALL)
    here = np.array([order[at] for order, at in steps])
    total = np.stack([removed[:, 0, here == axis].sum(axis=1) for axis in range(len(FILTERS))], axis=1)
    found = {
        "kept": choose(PASS, PASS, ALL)[:, 0],
        "removed": removed[:, 0],
        "redundant": choose(ALL, FAIL, ALL)[:, 0] - removed[:, 0],
        "unique_fails": choose(PASS, FAIL, PASS)[:, 0],
        "good_lost": removed[:, 1],
        "toxic_lost": removed[:, 2],
        "shapley": total[:, here],
    }
    return [("".join(FILTERS[i] for i in order), at + 1) for order, at in steps], found


def _contracting() -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(1)
            part = np.repeat(np.arange(batch.num_rows), np.diff(cells.offsets.to_numpy()))
            outcome, *kinds = (column.to_numpy() for column in cells.flatten().flatten())
            # Bit 0 is the first filter, so it has to be the first axis of the tensor.
            places = tuple(outcome >> i & 1 for i in range(len(FILTERS)))
            counts = np.zeros((batch.num_rows, len(kinds), *[2] * len(FILTERS)), np.int64)
            for kind, sizes in enumerate(kinds):
                counts[(part, kind, *places)] = sizes
            steps, found = measure(counts)
            orders, numbers = zip(*steps, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), len(steps)))),
                    pa.array(orders * batch.num_rows, pa.string()),
                    pa.array(numbers * batch.num_rows, pa.int32()),
                    *[pa.array(found[m].ravel()) for m in MEASURES],
                ],
                ["part", "filter_order", "step", *MEASURES],
            )

    return run


def audit_filters(docs: DataFrame, labels: DataFrame, part: Column) -> DataFrame:
    """For each part, order of the filters and step: what the filter at that step does to the documents.

    ``docs`` has doc_id and text, ``labels`` doc_id, quality and toxic.  Counted are the
    documents kept after the step, removed in it, redundant (failing, but removed before),
    failing this filter alone, and removed though good or because toxic; ``shapley`` is
    what the filter removes over all orders together.
    """
    cells = outcome_counts(docs, labels, part).groupBy("part").agg(F.collect_list(F.struct("outcome", "documents", "good", "toxic")).alias("cells"))
    schema = "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES)
    return cells.mapInArrow(_contracting(), schema)
