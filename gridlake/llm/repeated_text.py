"""Remove passages that an earlier document already holds, with suffix arrays.

A byte goes if it lies in a string of LENGTH bytes that also starts in a document with a
smaller id.  To find such strings, suffixes are sorted by difference cover: suffixes at
two of three places are sorted by triples of symbols, whose ranks become the symbols of a
shorter text, sorted in the same way; the remaining suffixes follow from the next one's
rank, and both orders are merged.  Neighbours in the order are compared over LENGTH bytes.

The sort is spread over tasks so that suffixes with an equal start of LENGTH bytes meet:
each suffix goes where the smallest hash of the short strings within that start sends it.
Neighbouring suffixes mostly agree on it, so they travel together as one window of text.

Before any text moves, documents send only the hashes of their windows and learn which of
them another document has too.  Of equal windows met in one task, only those of the
smallest id go on to the sort; so a passage that a third of all documents hold reaches it
once for each piece of text that was read, not once for each document.

Defined results: a null text counts as an empty one; a document without an id keeps its
text and removes nothing elsewhere; rows with equal ids count as one document, so they
remove nothing from each other; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.batches import text_chunks

LENGTH = 50
SEED_BYTES = 24  # length of the hashed strings, a multiple of 8
KEY_BYTES = 6  # of a window's hash; windows that agree on them by chance are only sorted in vain
BUCKETS = 4  # of hashes for each shuffle partition
READ_BYTES = 4 << 20  # text whose windows are found at once
GROUPED_BYTES = 16 << 20  # rows taken at once from sorted input
FEW_SYMBOLS = 1024  # symbols whose pairs need no names of their own
SORTED_BYTES = 1 << 20  # text sorted at once, more only for one hash


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The suffix array of a text of positive whole numbers, by the difference cover of three."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), dtype=np.int64)
    symbols = text if text.max() < FEW_SYMBOLS else np.unique(text, return_inverse=True)[1] + 1
    padded = np.concatenate([symbols, [0, 0, 0]]).astype(np.int64)
    size = int(padded.max()) + 1
    # One place past the end belongs to the sample when it closes the first third.
    sample = np.concatenate([np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)])
    pair = padded[:-1] * size + padded[1:]
    if size > FEW_SYMBOLS:
        pair = np.unique(pair, return_inverse=True)[1]
    triples = pair[sample] * size + np.append(padded, 0)[sample + 2]
    names = np.unique(triples, return_inverse=True)[1] + 1
    if names.max() < len(sample):
        ordered = sample[suffix_order(names)]
    else:
        ordered = sample[np.argsort(names)]
    rank = np.zeros(n + 3, np.int64)
    rank[ordered] = np.arange(1, len(ordered) + 1)
    ordered = ordered[ordered < n]
    rest = np.arange(0, n, 3)
    by_next = padded[:n] * (n + 3) + rank[1 : n + 1]
    rest = rest[np.argsort(by_next[rest])]
    # A remaining suffix is compared with the sampled ones by a symbol and a rank, or two symbols and a rank.
    first, second = ordered[ordered % 3 == 1], ordered[ordered % 3 == 2]
    by_second = pair[:n] * (n + 3) + rank[2 : n + 2]
    before = np.searchsorted(by_next[first], by_next[rest]) + np.searchsorted(by_second[second], by_second[rest])
    return np.insert(ordered, before, rest)


def repeated_starts(text: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Which of the places ``starts`` begin LENGTH bytes that also begin at a place of a smaller owner."""
    known = np.full(len(text), -1)
    known[starts] = np.arange(len(starts))
    order = known[suffix_order(text.astype(np.int64) + 1)]
    order = order[order >= 0]
    at = starts[order]
    differs = np.ones(len(order), bool)
    for i in range(1, len(order), 1 << 16):
        a, b = at[i - 1 : i - 1 + (1 << 16)], at[i : i + (1 << 16)]
        reach = np.arange(LENGTH)
        differs[i : i + len(b)] = (text[a[: len(b), None] + reach] != text[b[:, None] + reach]).any(axis=1)
    group = np.cumsum(differs) - 1
    least = np.minimum.reduceat(owner[order], np.flatnonzero(differs))
    out = np.zeros(len(starts), bool)
    out[order] = least[group] < owner[order]
    return out


def _slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``data`` behind each other, and their bounds."""
    ends = np.cumsum(lengths)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
    return data[places], np.concatenate([[0], ends]).astype(np.int64)


def _routes(data: np.ndarray) -> np.ndarray:
    """For each place, the smallest hash of the SEED_BYTES strings within the next LENGTH bytes."""
    x = data.astype(np.uint64)
    for shift in (1, 2, 4):
        x = x[:-shift] | (x[shift:] << np.uint64(8 * shift))
    mixed = np.zeros(len(x) - SEED_BYTES + 8, np.uint64)
    with np.errstate(over="ignore"):
        for at in range(0, SEED_BYTES, 8):
            mixed = (mixed ^ x[at : at + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    span, width = LENGTH - SEED_BYTES + 1, 1
    while 2 * width <= span:
        mixed = np.minimum(mixed[:-width], mixed[width:])
        width *= 2
    return np.minimum(mixed[: len(mixed) - (span - width)], mixed[span - width :])


def _runs(ids: pa.Array, texts: pa.Array) -> tuple[np.ndarray, ...] | None:
    """Runs of suffixes that go the same way: their text, hashes, documents' ids, starts there, first and last places."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] - offsets[0] < LENGTH:
        return None
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    route = _routes(data)
    # Where a route changes or a document's last full string has begun, a run ends.
    full = np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1])
    changed = np.flatnonzero(route[1:] != route[:-1]) + 1
    edges = np.unique(np.concatenate([changed, offsets[:-1], full]))
    edges = edges[edges <= len(route)]
    first, last = edges[:-1], edges[1:]
    doc = np.searchsorted(offsets, first, side="right") - 1
    inside = first < full[doc]
    first, last, doc = first[inside], last[inside], doc[inside]
    return data, route[first], ids.to_numpy(zero_copy_only=False)[doc], first - offsets[doc], first, last


def _keys(route: np.ndarray) -> np.ndarray:
    """Evenly spread keys of KEY_BYTES bytes."""
    with np.errstate(over="ignore"):
        return (route * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - 8 * KEY_BYTES)


def _packed(values: np.ndarray, width: int = 8) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes, width: int = 8) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<i8").ravel()


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> 16) * buckets) >> (8 * KEY_BYTES - 16)


def _asking(buckets: int) -> Callable:
    """Which documents have which keys, in buckets of keys; ``known`` if others are known to have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, 1, READ_BYTES):
            found = _runs(chunk.column(0), chunk.column(1))
            if found is None:
                continue
            keys, docs = _keys(found[1]).astype(np.int64), found[2]
            order = np.lexsort((docs, keys))
            keys, docs = keys[order], docs[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (docs[1:] != docs[:-1])
            keys, docs = keys[new], docs[new]
            # A key's smallest and largest id tell the others enough.
            outer = np.ones(len(keys), bool)
            outer[1:-1] = (keys[1:-1] != keys[:-2]) | (keys[1:-1] != keys[2:])
            rows = [(int(docs[0]) % buckets, True, _packed(docs[~outer]), _packed(keys[~outer], KEY_BYTES))] if not outer.all() else []
            keys, docs = keys[outer], docs[outer]
            bucket = _bucket(keys, buckets)
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                rows.append((int(bucket[a]), False, _packed(docs[a:b]), _packed(keys[a:b], KEY_BYTES)))
            types = (pa.int64(), pa.bool_(), pa.binary(), pa.binary())
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["bucket", "known", "docs", "keys"])

    return run


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables that hold all rows of each of its values."""
    held, size, most = [], 0, GROUPED_BYTES
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size < most:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        values = table[0].to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        size = sum(b.nbytes for b in held)
        most = max(GROUPED_BYTES, 2 * size)
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held).combine_chunks()


def _answering(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys that several documents have, for each document that has them."""
    for table in _whole_groups(batches):
        known = table["known"].to_numpy()
        docs = [_unpacked(d) for d in table["docs"].to_pylist()]
        keys = [_unpacked(k, KEY_BYTES) for k in table["keys"].to_pylist()]
        known = np.repeat(known, [len(d) for d in docs])
        docs, keys = np.concatenate(docs), np.concatenate(keys)
        told_docs, told_keys = docs[known], keys[known]
        docs, keys = docs[~known], keys[~known]
        if len(keys):
            order = np.argsort(keys, kind="stable")
            docs, keys = docs[order], keys[order]
            cuts = np.flatnonzero(np.diff(keys, prepend=-1))
            several = np.minimum.reduceat(docs, cuts) < np.maximum.reduceat(docs, cuts)
            several = np.repeat(several, np.diff(np.append(cuts, len(keys))))
            docs, keys = docs[several], keys[several]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([told_docs, docs])), pa.array(np.concatenate([told_keys, keys]))], ["doc_id", "key"]
        )


def _sending(buckets: int) -> Callable:
    """Windows that other documents may have, packed by buckets of their routes.

    Windows that a smaller id has in the same piece of text go without their text and route:
    all of them repeats.  The last three columns of the input are text, id and shared keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.select(list(range(batch.num_columns - 3, batch.num_columns)))
            for chunk in text_chunks([batch.filter(pc.is_valid(batch.column(2)))], 0, READ_BYTES):
                found = _runs(chunk.column(1), chunk.column(0))
                if found is None:
                    continue
                keys = _keys(found[1]).astype(np.int64)
                wanted = np.isin(keys, chunk.column(2).flatten().to_numpy())
                if not wanted.any():
                    continue
                data = found[0]
                keys, route, docs, start, first, last = (c[wanted] for c in (keys, *found[1:]))
                bucket = _bucket(keys, buckets)
                text, bounds = _slices(data, first, last - first + LENGTH - 1)
                code = _binaries(text, bounds).dictionary_encode().indices.to_numpy()
                owner = np.full(code.max() + 1, np.iinfo(np.int64).max)
                np.minimum.at(owner, code, docs)
                copies = docs > owner[code]
                rows = []
                if copies.any():
                    told_docs, told_start, told_first, told_last = (c[copies] for c in (docs, start, first, last))
                    # Windows side by side make one range.
                    head = np.flatnonzero(np.append(True, told_first[1:] != told_last[:-1]))
                    span = np.append(told_last[head[1:] - 1], told_last[-1]) - told_first[head] + LENGTH - 1
                    rows.append((int(told_docs[0]) % buckets, _packed(told_docs[head]), _packed(told_start[head]), _packed(span), None, None))
                order = np.argsort(bucket, kind="stable")
                order = order[~copies[order]]
                bucket, route, docs, start, first, last = (c[order] for c in (bucket, route, docs, start, first, last))
                spans = last - first + LENGTH - 1
                text, bounds = _slices(data, first, spans)
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=buckets))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    packed = [_packed(c[a:b]) for c in (docs, start, spans, route.view(np.int64))]
                    rows.append((int(bucket[a]), *packed, pa.compress(text[bounds[a] : bounds[b]], "zstd", asbytes=True)))
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), *[pa.binary()] * 5), strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["bucket", "docs", "starts", "spans", "routes", "text"])

    return run


def _binaries(text: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(text)])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of documents that repeat text of earlier ones, out of windows sorted by bucket."""
    for table in _whole_groups(batches):
        out, parts, texts = [], [], []
        for row in table.to_pylist():
            docs, starts, spans = (_unpacked(row[name]) for name in ("docs", "starts", "spans"))
            if row["text"] is None:
                out.append((docs, starts, starts + spans))
            else:
                parts.append((_unpacked(row["routes"]), docs, starts, spans))
                texts.append(np.frombuffer(pa.decompress(row["text"], int(spans.sum()), "zstd"), np.uint8))
        if parts:
            route, docs, starts, spans = (np.concatenate(c) for c in zip(*parts, strict=True))
            order = np.argsort(route, kind="stable")
            text, bounds = _slices(np.concatenate(texts), (np.cumsum(spans) - spans)[order], spans[order])
            windows = _binaries(text, bounds).cast(pa.binary())
            out += _matches(route[order], docs[order], starts[order], windows)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["doc_id", "first", "last"])


def _matches(route: np.ndarray, docs: np.ndarray, begin: np.ndarray, windows: pa.Array) -> list[tuple[np.ndarray, ...]]:
    """Documents, starts and ends of what repeats an earlier document, by sorting the suffixes of windows in order of route."""
    coded = windows.dictionary_encode()
    code = coded.indices.to_numpy()
    owner = np.full(len(coded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(owner, code, docs)
    held = coded.dictionary
    bounds = np.frombuffer(held.buffers()[1], np.int32)[held.offset : held.offset + len(held) + 1].astype(np.int64)
    data = np.frombuffer(held.buffers()[2], np.uint8)
    runs = np.diff(bounds) - LENGTH + 1
    # Equal windows of later documents go as a whole; the first one's suffixes are sorted.
    copies = docs > owner[code]
    out = [(docs[copies], begin[copies], begin[copies] + runs[code[copies]] + LENGTH - 1)]
    route = route[np.unique(code, return_index=True)[1]]
    # A route's only window has no other text to match, so it isn't sorted.
    several = np.zeros(len(route), bool)
    several[1:] = route[1:] == route[:-1]
    several[:-1] |= several[1:]
    data, bounds = _slices(data, bounds[:-1][several], np.diff(bounds)[several])
    code = np.where(several, np.cumsum(several) - 1, -1)[code]
    runs, owner, route = runs[several], owner[several], route[several]
    at = 0
    while at < len(runs):
        upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SORTED_BYTES)) - 1)
        while upto < len(runs) and route[upto] == route[upto - 1]:  # windows of one route stay together
            upto += 1
        size = runs[at:upto]
        inner = np.repeat(bounds[at:upto] - bounds[at] - np.cumsum(size) + size, size) + np.arange(size.sum())
        gone = repeated_starts(data[bounds[at] : bounds[upto]], inner, np.repeat(owner[at:upto], size))
        window = np.repeat(np.arange(at, upto), size)
        edge = np.ones(len(gone), bool)
        edge[1:] = (gone[1:] != gone[:-1]) | (window[1:] != window[:-1])
        first = np.flatnonzero(edge)
        last = np.append(first[1:], len(gone))
        first, last = first[gone[first]], last[gone[first]]
        shift = inner[first] + bounds[at] - bounds[window[first]]
        # The first document may hold a window several times.
        holders = np.flatnonzero(~copies & (code >= at) & (code < upto))
        holders = holders[np.argsort(code[holders], kind="stable")]
        low, high = (np.searchsorted(code[holders], window[first], side=s) for s in ("left", "right"))
        each = np.repeat(np.arange(len(first)), high - low)
        rows = holders[_slices(np.arange(len(holders)), low, high - low)[0]]
        out.append((docs[rows], begin[rows] + shift[each], begin[rows] + shift[each] + (last - first)[each] + LENGTH - 1))
        at = upto
    return out


def _cutting(names: list[str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1), strict=True):
                data, kept, at, removed, spans = (text.as_py() or "").encode(), [], 0, 0, 0
                for r in sorted((r["first"], r["last"]) for r in ranges.as_py() or []):
                    first, last = min(r[0], len(data)), min(r[1], len(data))
                    if last <= at and spans:
                        continue
                    spans += not spans or first > at
                    kept.append(data[at : max(first, at)])
                    removed += last - max(first, at)
                    at = last
                rows.append((len(data), removed, spans, b"".join([*kept, data[at:]])))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *arrays], [*names, "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, keep: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``keep`` of each document, n_bytes, n_removed, n_spans (removed runs) and the bytes kept."""
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    asked = texts.mapInArrow(_asking(buckets), "bucket long, known boolean, docs binary, keys binary")
    shared = asked.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_answering, "doc_id long, key long")
    shared = shared.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("_keys"))
    # Both joins take the same columns, so the texts are shuffled once.
    texts = docs.select(*[F.col(name).alias(f"_kept_{i}") for i, name in enumerate(keep)], F.col(text_col).alias("_text"), F.col(id_col).cast("long").alias("_doc"))
    windows = texts.join(shared, F.col("_doc") == F.col("_id"), "left").drop("_id")
    windows = windows.mapInArrow(_sending(buckets), "bucket long, docs binary, starts binary, spans binary, routes binary, text binary")
    ranges = windows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_repeats, "doc_id long, first long, last long")
    ranges = ranges.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("first", "last")).alias("_ranges"))
    schema = docs.select(*keep).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    joined = texts.join(ranges, F.col("_doc") == F.col("_id"), "left").drop("_id", "_doc")
    return joined.mapInArrow(_cutting(keep), schema)
