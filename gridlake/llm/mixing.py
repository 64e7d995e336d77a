"""Mix sources to target weights in a tree of domains, languages and sources.

Every node of the tree has a weight among its siblings; without one it has the weight
OTHER.  A budget of tokens is passed down by weights.  A leaf can give each document
up to ``most_epochs`` times; if it still falls short, its siblings share what it lacks
by their weights, and only what a whole branch cannot give goes to the branches beside
its ancestors.

Documents of a leaf are ordered by a seeded hash, anew in each epoch, and the leaf gives
the prefix of that order which fills its share: whole epochs first, then documents
until the share is reached.  Running totals are taken over hashed buckets, then within
a bucket, so a leaf with most of the rows is spread over many tasks.

Only the tree, a row for each domain, language and source, reaches the driver, and only
its sums.  Everything is built from column functions.

Defined results: a null domain, language or source is a name of its own; a document
without tokens takes no room and comes with the first epoch; rows with equal ids are
separate documents with the same place in the order; an empty table gives no rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.session import cut_lineage

OTHER = 1.0
BUCKETS = 256  # of each leaf, at least
ROWS_PER_BUCKET = 100_000

Path = tuple[str | None, ...]


def divide(amount: float, weights: Mapping, limits: Mapping) -> dict:
    """Shares of ``amount`` by weight, none above its limit; what one lacks goes to the others."""
    shares = dict.fromkeys(limits, 0.0)
    open_, left = {k for k in limits if weights[k] > 0}, amount
    while open_ and left > 0:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if left * weights[k] / total >= limits[k]}
        if not full:
            shares |= {k: left * weights[k] / total for k in open_}
            break
        for k in full:
            shares[k] = limits[k]
        left -= sum(limits[k] for k in full)
        open_ -= full
    return shares


def leaf_budgets(held: Mapping[Path, float], weights: Mapping[Path, float], budget: float, most_epochs: int) -> dict[Path, float]:
    """Tokens that each leaf gives; ``held`` has the tokens of each leaf."""
    children: dict[Path, set[Path]] = defaultdict(set)
    limit: dict[Path, float] = defaultdict(float)
    for leaf, tokens in held.items():
        for depth in range(len(leaf) + 1):
            limit[leaf[:depth]] += tokens * most_epochs
            if depth:
                children[leaf[: depth - 1]].add(leaf[:depth])
    shares = {(): min(budget, limit[()])}
    stack: list[Path] = [()]
    while stack:
        node = stack.pop()
        if below := sorted(children.get(node, ()), key=str):
            shares |= divide(shares[node], {k: weights.get(k, OTHER) for k in below}, {k: limit[k] for k in below})
            stack.extend(below)
    return {leaf: shares.get(leaf, 0.0) for leaf in held}


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    tokens: Column,
    weights: Mapping[Path, float],
    share: float,
    most_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """The documents chosen, once for each epoch that takes them, with their ``epoch`` from 0.

    ``levels`` has the tree's levels from the top, and ``weights`` the weight of a node by
    its path of names.  ``share`` is the budget as a part of all tokens.
    """
    leaf = F.to_json(F.struct(*(c.cast("string").alias(n) for n, c in levels.items()))).alias("_leaf")
    sizes = cut_lineage(docs.select(leaf, F.col(id_col).alias("_id"), F.coalesce(tokens, F.lit(0)).cast("long").alias("_tokens")))
    rows = {r["_leaf"]: r for r in sizes.groupBy("_leaf").agg(F.sum("_tokens").alias("held"), F.count("*").alias("rows")).collect()}
    paths = {key: tuple(json.loads(key).get(n) for n in levels) for key in rows}
    held = {paths[key]: r["held"] for key, r in rows.items()}
    budgets = leaf_budgets(held, weights, share * sum(held.values()), most_epochs)
    # A leaf gives some whole epochs and a part of the next; one without tokens is taken once.
    plan = [(key, *(divmod(int(budgets[paths[key]]), r["held"]) if r["held"] else (1, 0))) for key, r in rows.items()]
    epochs = _small_table(docs, plan, "_leaf string, _whole int, _rest long")
    place = F.xxhash64(F.lit(seed), "_whole", "_id").alias("_place")
    ends = _prefix_ends(sizes.join(epochs, "_leaf").select("*", place), max((r["rows"] for r in rows.values()), default=0))
    last = {r["_leaf"]: r["last"] for r in ends.collect()}
    chosen = _small_table(
        docs,
        [(*row, *(last.get(row[0]) or (None, None))) for row in plan],
        f"_leaf string, _whole int, _rest long, _last_place long, _last_id {docs.schema[id_col].dataType.simpleString()}",
    )
    at = F.struct(F.xxhash64(F.lit(seed), "_whole", id_col), F.col(id_col))
    within = F.col("_last_place").isNotNull() & (at <= F.struct("_last_place", "_last_id"))
    times = F.col("_whole") + F.when(within, 1).otherwise(0)
    return (
        docs.withColumn("_leaf", leaf)
        .join(chosen, "_leaf")
        .withColumn("_times", times)
        .where("_times > 0")
        .select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))
    )


def _small_table(docs: DataFrame, rows: list[tuple], schema: str) -> DataFrame:
    """Rows of the tree as a constant table, whose small size Spark knows when it plans a join."""
    names = [part.split()[0] for part in schema.split(", ")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    return docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema.replace(' ', ':').replace(',:', ', ')}>>")))


def _prefix_ends(placed: DataFrame, most_rows: int) -> DataFrame:
    """The last place and id of each leaf's prefix that stays within its rest of tokens.

    The order of places is cut into buckets; only the bucket in which the rest runs out is
    sorted, the others count by their sums.
    """
    buckets = max(BUCKETS, -(-most_rows // ROWS_PER_BUCKET))
    bucket = F.floor((F.col("_place") / F.lit(2.0**64) + 0.5) * buckets).alias("_bucket")
    placed = placed.where("_rest > 0").select("*", bucket)
    sums = placed.groupBy("_leaf", "_bucket").agg(F.sum("_tokens").alias("_sum"), F.first("_rest").alias("_rest"))
    before = F.sum("_sum").over(Window.partitionBy("_leaf").orderBy("_bucket")) - F.col("_sum")
    cut = sums.withColumn("_before", before).where("_before <= _rest and _before + _sum > _rest").select("_leaf", "_bucket", "_before")
    # Rows with equal places and ids stand or fall together.
    upto = F.col("_before") + F.sum("_tokens").over(Window.partitionBy("_leaf").orderBy("_place", "_id"))
    inside = placed.join(cut, ["_leaf", "_bucket"]).withColumn("_upto", upto).withColumn("_fits", F.col("_upto") <= F.col("_rest"))
    # If not one document of that bucket fits, the prefix ends where the bucket starts.
    return inside.groupBy("_leaf").agg(
        F.coalesce(F.max(F.when(F.col("_fits"), F.struct("_place", "_id"))), F.struct((F.min("_place") - 1).alias("_place"), F.max("_id").alias("_id"))).alias("last")
    )
