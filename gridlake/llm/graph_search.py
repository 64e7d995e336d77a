"""Approximate nearest neighbours by inner product over robust-pruned graphs.

Vectors are dealt to shards, and each shard links its vectors into a directed graph.
A greedy search of the graph built so far proposes neighbours for a vector; pruning
keeps a proposal only if no kept neighbour is closer to it, by the factor RELAX, than
the vector itself, which leaves near and far edges that lead on.  Copies of one vector
share a place in the graph, since pruning would cut them off from each other.  Every
query then runs a beam search in each shard, in cells of one shard and one block of
queries, and the shards' findings are merged.

A last component that brings all vectors to one length turns the largest inner
product into the smallest distance, so the graph needs one measure only.  Scores are
computed again from the original vectors in double precision.

Defined results: null or zero vectors, and those with null, infinite or undefined
components, take no part; a shorter vector counts as filled up with zeros; a query in
front of fewer than k candidates gets all of them; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.vectors import block, clean_vectors, matrix
from gridlake.session import cut_lineage

SHARD_ROWS = 8192
DEGREE = 32
BUILD_BEAM = 48
SEARCH_BEAM = 96
RELAX = 1.2  # squared distances
INSERTED = 512  # vectors added to the graph at once
QUERY_BLOCK = 8192  # queries that search a shard in one task
QUERIES_AT_ONCE = 1024
SEED = 7


def beam_search(points: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest points found for each query, nearest first, and their squared distances.

    Searches move in step: each expands its nearest point not yet expanded.  ``graph``
    has the neighbours of each point, -1 where there are fewer.  Missing places have
    point -1 and distance infinity.
    """
    n = len(queries)
    norms = np.einsum("ij,ij->i", points, points)

    def distance(at: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return norms[at] - 2 * np.einsum("ijk,ik->ij", points[at], queries[rows])

    seen = np.zeros((n, len(points)), bool)
    rows = np.arange(n)
    near = np.full((n, beam), -1)
    near[:, : len(starts)] = starts[:beam]
    far = np.full((n, beam), np.inf, points.dtype)
    far[:, : len(starts)] = distance(near[:, : len(starts)], rows)
    seen[:, starts] = True
    done = near < 0
    while len(rows := np.flatnonzero(~done.all(axis=1))):
        pick = np.argmin(np.where(done[rows], np.inf, far[rows]), axis=1)
        done[rows, pick] = True
        next_to = graph[near[rows, pick]]
        new = (next_to >= 0) & ~seen[rows[:, None], next_to]
        r, c = np.nonzero(new)
        seen[rows[r], next_to[r, c]] = True
        gap = np.where(new, distance(next_to, rows), np.inf)
        all_far = np.concatenate([far[rows], gap], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        near[rows] = np.take_along_axis(np.concatenate([near[rows], np.where(new, next_to, -1)], axis=1), best, axis=1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], ~new], axis=1), best, axis=1)
        far[rows] = np.take_along_axis(all_far, best, axis=1)
    order = np.argsort(far, axis=1)
    return np.take_along_axis(near, order, axis=1), np.take_along_axis(far, order, axis=1) + np.einsum("ij,ij->i", queries, queries)[:, None]


def prune(points: np.ndarray, at: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Up to DEGREE diverse neighbours for the points ``at`` out of those proposed, -1 for none."""
    own = np.where(proposed == at[:, None], -1, proposed)
    own = np.sort(own, axis=1)
    own[:, 1:][own[:, 1:] == own[:, :-1]] = -1
    vectors = points[own]
    away = ((vectors - points[at][:, None]) ** 2).sum(axis=2)
    away[own < 0] = np.inf
    kept = np.full((len(at), DEGREE), -1)
    rows = np.arange(len(at))
    for place in range(DEGREE):
        pick = np.argmin(away, axis=1)
        left = np.isfinite(away[rows, pick])
        if not left.any():
            break
        kept[left, place] = own[left, pick[left]]
        between = ((vectors - vectors[rows, pick][:, None]) ** 2).sum(axis=2)
        away[(RELAX * between <= away) | ~left[:, None]] = np.inf
        away[rows, pick] = np.inf
    return kept


def starts_of(n: int) -> np.ndarray:
    """The points at which searches of a graph of n points start."""
    return np.random.default_rng(SEED).permutation(n)[:8]


def build_graph(points: np.ndarray) -> np.ndarray:
    """The pruned graph of the points, which all differ."""
    n = len(points)
    order = np.random.default_rng(SEED).permutation(n)
    graph = np.full((n, DEGREE), -1)
    starts = starts_of(n)
    graph[starts] = prune(points, starts, np.tile(starts, (len(starts), 1)))
    added = len(starts)
    while added < n:
        new = order[added : added + min(INSERTED, added)]
        near, _ = beam_search(points, graph, starts, points[new], BUILD_BEAM)
        graph[new] = prune(points, new, np.concatenate([near, np.tile(new[: min(8, len(new))], (len(new), 1))], axis=1))
        # Each edge leads back too; a point with too many neighbours is pruned again.
        source, target = np.repeat(new, DEGREE), graph[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by = np.argsort(target, kind="stable")
        source, target = source[by], target[by]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        for a in range(0, len(ends), INSERTED):
            part, width = ends[a : a + INSERTED], min(int(count[a : a + INSERTED].max()), 4 * DEGREE)
            place = first[a : a + INSERTED, None] + np.arange(width)
            back = np.where(np.arange(width) < count[a : a + INSERTED, None], source[np.minimum(place, len(source) - 1)], -1)
            both = np.concatenate([graph[part], back], axis=1)
            graph[part] = prune(points, part, both)
        added += len(new)
    return graph


def _linked(k: int, longest: float):
    def run(shard: pa.Table) -> pa.Table:
        """The shard's vectors with their place in its graph; the first copy of each has the place's neighbours."""
        shard = shard.sort_by("vec_id")
        vectors = matrix(shard["vector"])
        _, first, place = np.unique(vectors.astype(np.float32), axis=0, return_index=True, return_inverse=True)
        place = place.ravel()
        graph = build_graph(_points(vectors[first], longest))
        by = np.argsort(place, kind="stable")
        copy = np.empty(len(place), np.int64)
        copy[by] = np.arange(len(place)) - np.searchsorted(place[by], place[by])
        # A query may be a copy itself, so one more than k can be needed.
        kept = copy <= k
        place, leads = place[kept], copy[kept] == 0
        ends = np.concatenate([[0], np.cumsum(leads * DEGREE)]).astype(np.int32)
        near = pa.ListArray.from_arrays(pa.array(ends), pa.array(graph[place[leads]].ravel(), pa.int32()))
        shard = shard.filter(pa.array(kept))
        return pa.table({"shard": shard["shard"], "vec_id": shard["vec_id"], "vector": shard["vector"], "place": pa.array(place, pa.int32()), "near": near})

    return run


def _points(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with the component that brings them to one length."""
    last = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, last]).astype(np.float32)


def _search(k: int, longest: float):
    def run(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("place", "ascending"), ("vec_id", "ascending")])  # queries have no place and come last
        n = len(cell) - cell["place"].null_count
        vectors, ids = matrix(cell["vector"]), cell["vec_id"].to_numpy()
        held, held_ids, asked, asked_ids = vectors[:n], ids[:n], vectors[n:], ids[n:]
        out = []
        if len(held) and len(asked):
            first, copies = np.unique(cell["place"][:n].to_numpy(), return_index=True, return_counts=True)[1:]
            points = _points(held[first], longest)
            graph = cell["near"][:n].combine_chunks().flatten().to_numpy().reshape(-1, DEGREE)
            beam, copy = min(len(points), max(SEARCH_BEAM, 2 * k)), np.arange(copies.max())
            for i in range(0, len(asked), QUERIES_AT_ONCE):
                part, own = asked[i : i + QUERIES_AT_ONCE], asked_ids[i : i + QUERIES_AT_ONCE]
                near, _ = beam_search(points, graph, starts_of(len(points)), np.column_stack([part, np.zeros(len(part))]).astype(np.float32), beam)
                scores = np.einsum("ijk,ik->ij", held[first[near]], part)
                scores[near < 0] = -np.inf
                best = np.lexsort((held_ids[first[near]], -scores), axis=1)[:, : k + 1]
                near, scores = np.take_along_axis(near, best, axis=1), np.take_along_axis(scores, best, axis=1)
                # Each vector found stands for all its copies.
                rows = np.minimum(first[near][:, :, None] + copy, n - 1)
                taken = (copy < copies[near][:, :, None]) & (held_ids[rows] != own[:, None, None])
                rows, scores = rows.reshape(len(part), -1), np.where(taken, scores[:, :, None], -np.inf).reshape(len(part), -1)
                best = np.lexsort((held_ids[rows], -scores), axis=1)[:, :k]
                r, c = np.nonzero(np.isfinite(np.take_along_axis(scores, best, axis=1)))
                found = rows[r, best[r, c]]
                out.append((own[r], held_ids[found], np.einsum("ij,ij->i", held[found], part[r])))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return run


def _cells(graphs: DataFrame, queries: DataFrame, shards: int, blocks: int) -> DataFrame:
    """Rows of each cell: the graph of one shard, and one block of queries without a place in it."""
    held = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), "vec_id", "vector", F.lit(None).cast("int").alias("place"),
        F.lit(None).cast("array<int>").alias("near"), block("vec_id", blocks, 1).alias("block"),
    )
    return held.unionByName(asked)


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """About the k largest inner products of each query: query_id, rank from 1, vec_id, score.

    Both sides have vec_id and vector as ``clean_vectors`` returns them.  A query's own
    id is no candidate.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    queries, candidates = (cut_lineage(side.where(squares > 0)) for side in (queries, candidates))
    rows, longest = candidates.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-queries.count() // QUERY_BLOCK))
    held = candidates.select(block("vec_id", rows, SHARD_ROWS).alias("shard"), "vec_id", "vector")
    # Graphs are built once and kept in the shared folder, however many blocks of queries search them.
    graphs = cut_lineage(held.groupBy("shard").applyInArrow(_linked(k, longest or 0.0), "shard int, vec_id long, vector array<double>, place int, near array<int>"))
    cells = _cells(graphs, queries, shards, blocks).groupBy("shard", "block")
    found = cells.applyInArrow(_search(k, longest or 0.0), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vectors_of(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The rows that can be searched, one for each id, as vec_id and vector."""
    return clean_vectors(rows, id_col, vector_col)
