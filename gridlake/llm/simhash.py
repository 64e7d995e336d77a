"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, each set if more than half of the hashes of a text's
word shingles have it set.  Texts whose fingerprints differ in few bits are linked,
and links join documents into groups.

Equal fingerprints are merged first.  Two fingerprints within r bits agree wholly
on at least one of r + 1 blocks of bits, so each block's values are the first level
of the search: fingerprints at distance 0 on the block share a shard.  Within a
shard a vantage-point tree partitions them by their Hamming distance from a chosen
fingerprint, and the triangle inequality prunes: a ring is compared only with
fingerprints whose distance from the vantage point is within r of the ring.  A shard
that many fingerprints share is cut into chunks, and cells of two chunks each are
searched apart.  A shard reports one link from each member to its group's first
fingerprint, never all pairs.

Defined results: a text without words, or a null text, has fingerprint zero, which is
linked like any other; rows with equal ids are separate; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.components import connected_components
from gridlake.session import cut_lineage

HASH_SEED = 42
BITS = 64
LEAF_PAIRS = 1 << 18  # fingerprints compared directly, as a product of both sides
LEAST_CHUNK = 2048
USUAL_SHARDS = 4  # a shard of over so many times the usual size is cut into chunks


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of a text over shingles of ``words`` words, lower-casing A to Z."""
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)), np.uint64, n
    )
    set_in = np.zeros(BITS, np.int64)
    for at in range(0, n, 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].astype(">u8").view(np.uint8)).reshape(-1, BITS)
        set_in += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(set_in * 2 > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's doc_id and fingerprint, a long that holds the 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(run, "doc_id long, fingerprint long")


class Groups:
    """Numbers joined into groups, each known by its smallest member."""

    def __init__(self, count: int):
        self.root = np.arange(count)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join a[i] with b[i] for all i."""
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def link_near(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the index of the first one in its group of linked ones."""
    groups = Groups(len(prints))

    def compare(a: np.ndarray, b: np.ndarray) -> None:
        step = max(1, LEAF_PAIRS // len(b))
        for at in range(0, len(a), step):
            i, j = np.nonzero(np.bitwise_count(prints[a[at : at + step], None] ^ prints[b]) <= radius)
            groups.join(a[at : at + step][i], b[j])

    stack = [(np.arange(len(prints)), np.arange(len(prints)))]
    while stack:
        a, b = stack.pop()
        if not len(a) or not len(b):
            continue
        if len(a) * len(b) <= LEAF_PAIRS:
            compare(a, b)
            continue
        vantage = prints[a[len(a) // 2]]
        from_a, from_b = np.bitwise_count(prints[a] ^ vantage), np.bitwise_count(prints[b] ^ vantage).astype(np.int16)
        middle = int(np.median(from_a))
        inner = from_a <= middle if (from_a > middle).any() else from_a < middle
        if not inner.any():  # all at one distance, which splits no further
            compare(a, b[np.abs(from_b - middle) <= radius])
            continue
        for ring in (inner, ~inner):
            low, high = int(from_a[ring].min()), int(from_a[ring].max())
            stack.append((a[ring], b[(from_b >= low - radius) & (from_b <= high + radius)]))
    return groups.root


def _search(radius: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        cells, prints = table["cell"].to_numpy(), table["fingerprint"].to_numpy()
        order = np.argsort(cells, kind="stable")
        cells, prints = cells[order], prints[order]
        for part in np.split(prints, np.flatnonzero(np.diff(cells)) + 1):
            part = np.sort(part)
            root = link_near(part.view(np.uint64), radius)
            tied = root != np.arange(len(part))
            if tied.any():
                yield pa.RecordBatch.from_arrays([pa.array(part[tied]), pa.array(part[root[tied]])], ["a", "b"])

    return run


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b that join all distinct fingerprints within ``radius`` bits of each other into their groups."""
    blocks = radius + 1
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    keys = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ]
    placed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("size"))
    total = prints.count()
    usual = max(LEAST_CHUNK, USUAL_SHARDS * total // 2 ** (BITS // blocks))
    chunks = F.ceil(F.col("size") / F.lit(usual)).cast("int")
    large = sizes.where(F.col("size") > usual).select("key", chunks.alias("chunks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    cells = (
        placed.join(large, "key", "left")
        .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
        .select("fingerprint", "key", own.alias("own"), other.alias("other"))
        .select("fingerprint", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )
    return cells.repartition("cell").mapInArrow(_search(radius), "a long, b long")


def near_duplicates(docs: DataFrame, words: int, radius: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's doc_id, fingerprint (long) and component_id, the smallest doc_id of its group."""
    prints = cut_lineage(add_fingerprints(docs, words, id_col, text_col))
    firsts = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    linked = connected_components(near_links(firsts.select("fingerprint"), radius))
    firsts = firsts.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    named = firsts.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
