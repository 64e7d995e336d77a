"""Exact search for the highest inner products of integer vectors.

Every query is scored against every candidate, in cells of one block of queries and
one block of candidates.  Scores are not kept: each pass counts them in a histogram
of each query, the histograms of all cells are added up, and the bin that holds the
k-th highest score becomes the range of the next, finer pass.  When bins are single
scores, the k-th score is known, and a last pass keeps the scores above it and, of
those equal to it, the smallest ids.

Defined results: rows without an id or vector, or with null, infinite or undefined
components, take no part; a shorter vector counts as filled up with zeros; a query
with fewer than k candidates gets all of them; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.vectors import block, clean_vectors, matrix
from gridlake.session import cut_lineage

BIN_BITS = 7
BINS = 1 << BIN_BITS
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096


def _cells(queries: DataFrame, candidates: DataFrame, blocks: tuple[int, int]) -> DataFrame:
    """Rows of each cell: queries with their range (low, width, wanted), candidates without."""
    q_blocks, c_blocks = blocks
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1))).alias("c"), F.col("part").alias("q"), "vec_id", "vector", "low", "width", "wanted"
    )
    held = candidates.select(
        F.col("part").alias("c"), F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1))).alias("q"), "vec_id", "vector",
        F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("width"), F.lit(None).cast("long").alias("wanted"),
    )
    return asked.unionByName(held)


def _scored(visit: Callable, names: list[str]) -> Callable:
    """Score a cell and let ``visit`` choose what to return of each query."""

    def run(cell: pa.Table) -> pa.Table:
        ours = np.asarray(cell["low"].is_valid().combine_chunks())
        vectors, ids = matrix(cell["vector"]), cell["vec_id"].to_numpy()
        queries, candidates = np.flatnonzero(ours), np.flatnonzero(~ours)
        low, width, wanted = (cell[n].to_numpy()[queries].astype(np.int64) for n in ("low", "width", "wanted"))
        out: list[list[np.ndarray]] = [[] for _ in names]
        held, held_ids = vectors[candidates].T.copy(), ids[candidates]
        for i in range(0, len(queries) if len(candidates) else 0, 64):
            scores = (vectors[queries[i : i + 64]] @ held).astype(np.int64)
            for j, row in enumerate(scores, start=i):
                query = ids[queries[j]]
                found = visit(row[held_ids != query], held_ids[held_ids != query], low[j], width[j], wanted[j])
                for column, values in zip(out, [np.full(len(found[0]), query), *found], strict=True):
                    column.append(values)
        return pa.table({n: pa.array(np.concatenate(c) if c else np.zeros(0, np.int64), pa.int64()) for n, c in zip(names, out, strict=True)})

    return run


def _count(scores: np.ndarray, _: np.ndarray, low: int, width: int, wanted: int) -> list[np.ndarray]:
    """Counts by bin from the top, as far down as this cell alone could hold the wanted score."""
    bins = (scores[(scores >= low) & (scores < low + width * BINS)] - low) // width
    counts = np.bincount(bins, minlength=BINS)
    above = np.cumsum(counts[::-1])[::-1] - counts
    used = np.flatnonzero((counts > 0) & (above < wanted))
    return [used, counts[used]]


def _keep(scores: np.ndarray, ids: np.ndarray, low: int, _: int, wanted: int) -> list[np.ndarray]:
    """All scores above ``low``, and the smallest ids of the ``wanted`` ones equal to it."""
    ties = np.flatnonzero(scores == low)
    if len(ties) > wanted:
        ties = ties[np.argsort(ids[ties], kind="stable")[:wanted]]
    found = np.concatenate([np.flatnonzero(scores > low), ties])
    return [ids[found], scores[found]]


def top_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The k candidates with the highest inner product for each query, ties to smaller ids.

    Both sides have vec_id long and vector, an array of whole doubles.  A query's own id
    is no candidate.  Returns query_id, rank from 1, vec_id and score.
    """
    queries, candidates = cut_lineage(queries), cut_lineage(candidates)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n_queries, n_candidates = queries.count(), candidates.count()
    longest = candidates.agg(F.max(norm)).first()[0] or 0.0
    blocks = max(1, -(-n_queries // QUERY_BLOCK)), max(1, -(-n_candidates // CANDIDATE_BLOCK))
    candidates = candidates.withColumn("part", block("vec_id", n_candidates, CANDIDATE_BLOCK))
    reach = F.ceil(norm * longest).cast("long") + 1
    # Bin widths are powers of BINS, so a bin is exactly the range of the next pass.
    finer = F.greatest(F.lit(0), F.ceil(F.log2(2.0 * reach + 2) / BIN_BITS) - 1).cast("int")
    state = queries.withColumn("part", block("vec_id", n_queries, QUERY_BLOCK)).select(
        "*", (-reach).alias("low"), F.pow(F.lit(float(BINS)), finer).cast("long").alias("width"), F.lit(k).cast("long").alias("wanted"),
        F.lit(False).alias("known"),
    )
    while True:
        counted = _cells(state.where(~F.col("known")), candidates, blocks).groupBy("c", "q").applyInArrow(_scored(_count, ["vec_id", "bin", "rows"]), "vec_id long, bin long, rows long")
        bins = counted.groupBy("vec_id", "bin").agg(F.sum("rows").alias("rows"))
        down = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
        found = (
            bins.withColumn("upto", F.sum("rows").over(down))
            .join(state.select("vec_id", "wanted"), "vec_id")
            .where("upto >= wanted and upto - rows < wanted")
            .select("vec_id", "bin", (F.col("upto") - F.col("rows")).alias("above"))
        )
        # A query with fewer candidates than wanted keeps its whole range and takes all.
        state = cut_lineage(
            state.join(found, "vec_id", "left").select(
                "vec_id", "vector", "part",
                (F.col("low") + F.coalesce(F.col("bin") * F.col("width"), F.lit(0))).alias("low"),
                F.when(F.col("bin").isNull(), 1).otherwise(F.greatest(F.lit(1), F.col("width") / BINS)).cast("long").alias("width"),
                (F.col("wanted") - F.coalesce("above", F.lit(0))).alias("wanted"),
                (F.col("known") | F.col("bin").isNull() | (F.col("width") == 1)).alias("known"),
            )
        )
        if not state.where(~F.col("known")).take(1):
            break
    kept = _cells(state, candidates, blocks).groupBy("c", "q").applyInArrow(_scored(_keep, ["query_id", "vec_id", "score"]), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(rows: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Clean vectors, one for each id, with each component x turned into floor(scale * x)."""
    return clean_vectors(rows, id_col, vector_col).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
