"""Cut documents into size-balanced shards that keep equal texts together.

Documents with equal texts form one atomic group.  Groups are ordered by a
64-bit hash of their text, and the order is cut into contiguous shards so that
the largest shard is as small as it can be: the smallest capacity for which a
greedy fill needs no more than the wanted number of shards.

The order is never collected.  The driver holds a summary of it, segments of
neighbouring groups with their total size, and splits only the segments in
which a cut can still fall, until every such segment is a single group.  The
summary stays at some thousand rows whatever the number of documents.

Defined results: a null text counts as an empty one; rows with equal or null ids
are separate rows; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.session import cut_lineage

ROW_OVERHEAD = 8  # bytes each document takes beside its text
FIRST_BITS = 12  # the first summary has 2**12 segments
SPLIT_BITS = 7  # a segment that needs a closer look is split into 2**7
ROWS_PER_BUCKET = 100_000
LEAST_BUCKETS = 256

Segment = tuple[int, int, int, int]  # hash range start and width in bits, bytes, groups


def greedy_cuts(sizes: list[int], capacity: int, shards: int) -> list[int] | None:
    """Fill shards in order up to ``capacity``; the index after each shard's last item.

    None if the items do not fit into ``shards`` shards.
    """
    total = [0, *accumulate(sizes)]
    cuts, at = [], 0
    for _ in range(shards):
        at = bisect_right(total, total[at] + capacity) - 1
        cuts.append(at)
    return cuts if at == len(sizes) else None


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Binary search for the smallest capacity with which a greedy fill fits."""
    low = max([-(-sum(sizes) // shards), *sizes])
    high = max(low, sum(sizes))
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sizes, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _open_segments(segments: list[Segment], largest_group: int, shards: int) -> list[int]:
    """Segments of several groups in which a greedy cut may fall, for any capacity still possible."""
    sizes = [s[2] for s in segments]
    total = [0, *accumulate(sizes)]
    high = smallest_capacity(sizes, shards)
    low = max(-(-total[-1] // shards), largest_group)
    found: set[int] = set()
    first, last = 0, 0  # the cut lies between these totals
    for _ in range(shards):
        # The earliest cut leaves a whole segment out, the latest one takes a part of it.
        first = total[max(0, bisect_right(total, first + low) - 1)]
        last = min(last + high, total[-1])
        found.update(range(max(0, bisect_right(total, first) - 1), min(bisect_right(total, last), len(sizes))))
    return [i for i in sorted(found) if segments[i][3] > 1]


def _even_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """Cuts near equal totals within ``capacity``; the greedy ones where even cuts do not fit."""
    greedy = greedy_cuts(sizes, capacity, shards)
    assert greedy is not None, "the capacity comes from a feasible fill"
    back = greedy_cuts(sizes[::-1], capacity, shards)
    if back is None:
        return greedy
    earliest = [len(sizes) - x for x in back[::-1]][1:] + [len(sizes)]
    total = [0, *accumulate(sizes)]
    cuts, at = [], 0
    for i in range(shards):
        reach = bisect_right(total, total[at] + capacity) - 1
        aim = total[at] + (total[-1] - total[at]) / (shards - i)
        near = bisect_right(total, aim)
        if near > len(sizes) or aim - total[near - 1] <= total[near] - aim:
            near -= 1
        at = min(reach, max(earliest[i], near, at))
        cuts.append(at)
    return cuts


def _summary(groups: DataFrame, bits: int, split: int) -> DataFrame:
    """Totals of ``2**split`` hash ranges for each range of ``2**bits`` values."""
    width = bits - split
    return (
        groups.groupBy((F.shiftright(F.col("text_hash"), width)).alias("part"))
        .agg(F.sum("size").alias("size"), F.count("*").alias("groups"), F.max("size").alias("largest"))
        .select((F.shiftleft("part", width)).alias("start"), F.lit(width).alias("bits"), "size", "groups", "largest")
    )


def shard_bounds(groups: DataFrame, shards: int) -> list[int]:
    """Hash values at which the second and later shards start.

    ``groups`` has one row per group: text_hash long and size long.
    """
    rows = _summary(groups, 64, FIRST_BITS).collect()
    largest = max((r["largest"] for r in rows), default=0)
    segments = sorted((r["start"], r["bits"], r["size"], r["groups"]) for r in rows)
    while wanted := _open_segments(segments, largest, shards):
        closer = None
        by_bits: dict[int, list[int]] = {}
        for i in wanted:
            by_bits.setdefault(segments[i][1], []).append(segments[i][0])
        for bits, starts in by_bits.items():
            inside = groups.where(F.shiftleft(F.shiftright("text_hash", bits), bits).isin(starts))
            part = _summary(inside, bits, min(SPLIT_BITS, bits))
            closer = part if closer is None else closer.unionByName(part)
        drop = set(wanted)
        segments = sorted(
            [s for i, s in enumerate(segments) if i not in drop]
            + [(r["start"], r["bits"], r["size"], r["groups"]) for r in closer.collect()]
        )
    sizes = [s[2] for s in segments]
    if not sizes:
        return []
    cuts = _even_cuts(sizes, smallest_capacity(sizes, shards), shards)
    # A shard that stays empty starts where the order ends.
    return [segments[c][0] if c < len(segments) else 2**63 - 1 for c in cuts[:-1]]


def number_within(rows: DataFrame, key: str, order: str, count: int, slot: str = "slot") -> DataFrame:
    """Number the rows of each key from 0 without gaps, a bucket of them at a time.

    Rows of a key are spread over hashed buckets, the buckets' counts give each its
    first number, and only a bucket is sorted in one task.
    """
    buckets = max(LEAST_BUCKETS, -(-count // ROWS_PER_BUCKET))
    spread = rows.withColumn("_bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    counts = spread.groupBy(key, "_bucket").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select(key, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(key, "_bucket").orderBy(order)
    return (
        spread.withColumn("_at", F.row_number().over(inside) - 1)
        .join(first, [key, "_bucket"])
        .withColumn(slot, F.col("_first") + F.col("_at"))
        .drop("_bucket", "_at", "_first")
    )


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, size, text_crc32, shard (from 0) and slot (gapless from 0 within the shard)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    sized = cut_lineage(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        )
    )
    groups = cut_lineage(sized.groupBy("text_hash").agg(F.sum("size").alias("size")))
    bounds = shard_bounds(groups, shards)
    shard = F.lit(0)
    for bound in bounds:
        shard = shard + (F.col("text_hash") >= F.lit(bound)).cast("int")
    placed = sized.withColumn("shard", shard.cast("int"))
    return number_within(placed, "shard", "doc_id", sized.count()).select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")
    )
