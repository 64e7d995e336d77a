"""Exact copies of documents by an extendible-hash index on shared files.

Texts are equal if they are the same but for the length and kind of their white space.
Each has a 64-bit key.  A directory maps the leading bits of keys to buckets: it starts
with one bucket, and a bucket that holds too much text is split by one more bit, which
doubles the directory where needed.  Each bucket belongs to one task.  The task goes
through its keys in order, chains the texts that share a key and compares their bytes,
so two texts with one key stay apart.  The groups found are the index, written to the
session's shared folder.

Only texts that can have a copy travel: keys are first counted in SLOTS slots, and texts
whose slot holds one document stay where they are.  Copies within a batch travel as one.
A document finds its group by the digest of its text; groups with more than a thousandth
of all documents, of which there are at most a thousand, are broadcast for that.

Defined results: a null text counts as an empty one; a document without an id is kept only
if all its copies lack one; rows that repeat the smallest id of a group are all kept; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import text_chunks
from gridlake.llm.stored import store

SPACE = r"[\x20\x09-\x0D]+"
SLOT_BITS = 24
PREFIX_BITS = 18  # the directory's finest entries, counted once
BUCKET_BYTES = 64 << 20
HOT_SHARE = 1000


def build_directory(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of each prefix of keys; its length is a power of two.

    ``sizes`` has the bytes below each of the finest prefixes.  A bucket over ``capacity``
    is split as long as it covers more than one of them.
    """
    before = np.concatenate([[0], np.cumsum(sizes)])
    directory, count, waiting = np.zeros(1, np.int64), 1, [(0, 0, len(sizes))]
    while waiting:
        bucket, low, high = waiting.pop()
        if before[high] - before[low] <= capacity or high - low == 1:
            continue
        while len(directory) * (high - low) < 2 * len(sizes):
            directory = np.repeat(directory, 2)
        middle = (low + high) // 2
        width = len(sizes) // len(directory)
        directory[middle // width : high // width] = count
        waiting += [(bucket, low, middle), (count, middle, high)]
        count += 1
    return directory


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry for each distinct text of a batch, with its smallest id and number of rows."""
    for chunk in text_chunks(batches, column=2):
        table = pa.Table.from_batches([chunk]).group_by(["key", "digest", "text"]).aggregate([("id", "min"), ("size", "sum")])
        for batch in table.select(["key", "digest", "text", "id_min", "size_sum"]).to_batches():
            yield pa.RecordBatch.from_arrays(batch.columns, ["key", "digest", "text", "id", "size"])


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups of a bucket's entries, which arrive in the order of their keys."""
    key, chain, found = None, [], []

    def groups() -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [[]] * 3
        found.clear()
        types = (pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["digest", "least", "size"])

    for batch in batches:
        texts = batch.column(2)
        columns = [batch.column(i).to_pylist() for i in (0, 1, 3, 4)]
        for row, (entry_key, digest, least, size) in enumerate(zip(*columns, strict=True)):
            if entry_key != key:
                found += [tuple(e[1:]) for e in chain if e[3] > 1]
                key, chain = entry_key, []
            text = texts[row]
            same = next((e for e in chain if e[0] == text), None)
            if same:
                same[2] = min((i for i in (same[2], least) if i is not None), default=None)
                same[3] += size
            else:
                chain.append([text, digest, least, size])
        yield groups()
    found += [tuple(e[1:]) for e in chain if e[3] > 1]
    yield groups()


def _possible_copies(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The texts whose slot holds more than one document."""
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS)
    shared = keys.groupBy(slot.alias("slot")).count().where("count > 1")
    bit = F.col("slot").bitwiseAND(F.lit(63)).cast("int")
    # At most 2^SLOT_BITS / 64 rows, whatever the number of documents.
    filled = shared.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
    placed = texts.withColumn("slot", slot).withColumn("word", F.shiftright("slot", 6))
    return placed.join(F.broadcast(filled), "word").where(F.getbit("bits", bit) == 1).select(*texts.columns)


def build_index(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The groups of equal texts with several rows: digest, least (the smallest id) and size."""
    layout = "key long, digest binary, text string, id long, size long"
    entries = _possible_copies(texts, keys).select("key", "digest", "text", "id", F.lit(1).cast("long").alias("size")).mapInArrow(_merge_copies, layout)
    entries = store(entries, "possible-copies")
    prefix = F.shiftrightunsigned("key", 64 - PREFIX_BITS)
    held = entries.groupBy(prefix.alias("prefix")).agg(F.sum(F.octet_length("text").cast("long")).alias("bytes")).toArrow()
    sizes = np.zeros(1 << PREFIX_BITS, np.int64)
    sizes[held["prefix"].to_numpy()] = held["bytes"].to_numpy()
    directory = build_directory(sizes, BUCKET_BYTES)
    buckets = int(directory.max()) + 1
    spark = entries.sparkSession
    depth = len(directory).bit_length() - 1
    # At most 2^PREFIX_BITS rows.
    owners = spark.createDataFrame(pa.table({"entry": np.arange(len(directory)), "bucket": directory}))
    entry = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    owned = entries.withColumn("entry", entry).join(F.broadcast(owners), "entry")
    ordered = owned.repartition(max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))), "bucket").sortWithinPartitions("bucket", "key")
    groups = ordered.select("key", "digest", "text", "id", "size").mapInArrow(_chain, "digest binary, least long, size long")
    return store(groups, "copy-index")


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's doc_id, keep_id (the document that stays for it), group_size, kept and text_sha256."""
    text: Column = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), SPACE, " ")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).withColumns({"key": F.xxhash64("text"), "digest": F.unhex(F.sha2("text", 256))})
    keys = store(texts.select("id", "key", "digest"), "text-keys")
    groups = build_index(texts, keys)
    hot = F.col("size") > F.lit(keys.count() / HOT_SHARE)
    few = groups.where(hot).select("digest", F.col("least").alias("hot_least"), F.col("size").alias("hot_size"))
    named = keys.join(F.broadcast(few), "digest", "left")
    return _named(named.where("hot_size is not null"), "hot_least", "hot_size").unionByName(
        _named(named.where("hot_size is null").join(groups.where(~hot), "digest", "left"), "least", "size")
    )


def _named(found: DataFrame, least: str, size: str) -> DataFrame:
    keep = F.when(F.col(size).isNull(), F.col("id")).otherwise(F.col(least))
    return found.select(
        F.col("id").alias("doc_id"), keep.alias("keep_id"), F.coalesce(size, F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )
