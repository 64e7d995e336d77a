"""Mine phrases whose words occur together more often than their parts would suggest.

Counts of words and phrases live in weighted acyclic automata: a path from the start
spells a language and a phrase, phrases with the same beginning share their states, and
each state has the count of the phrase that ends there.  Every input task builds one from
its sorted phrases, level by level, and cuts it into ranges by the first two words.  The
tasks that own a range unite its automata and add up the weights, so no task holds more
than its range, however common a word or pair is.

A phrase's score compares its count with those of its parts.  For these lookups each range
of candidates asks for every distinct part once, builds an automaton of the answers and
composes it with its candidates.

Defined results: null texts count as empty ones and a null language as "und"; texts without
words give no phrases; doc_ids aren't used; repeated rows count as often as they occur; an
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlake.llm.batches import text_chunks
from gridlake.llm.stored import store

CUTS = b".,;:!?\n\x0b\x0c\r"
BLANKS = b" \t"
NO_LANGUAGE = "und"
SCALE = 1_000_000
MOST_ARCS = 2_000_000  # an input task hands its automaton over beyond this size
CHUNK_BYTES = 2 << 20  # text counted at once
MIX = np.uint64(0x9E3779B97F4A7C15)

SMALL = np.arange(256, dtype=np.uint8)
SMALL[65:91] += 32
KIND = np.zeros(256, np.uint8)
KIND[list(BLANKS)] = 1
KIND[list(CUTS)] = 2


@dataclass
class Arcs:
    """Arcs of one depth, sorted by source and symbol; arc i leads to state i of the next depth."""

    source: np.ndarray
    symbol: np.ndarray
    weight: np.ndarray


def merge_arcs(source: np.ndarray, symbol: np.ndarray, weight: np.ndarray, symbols: int) -> tuple[Arcs, np.ndarray]:
    """Equal arcs as one with their weights added, and the place of each given arc among them."""
    keys = source * np.int64(symbols) + symbol
    del source, symbol
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    weights = np.add.reduceat(weight[order], first) if len(first) else np.zeros(0, np.int64)
    keys = keys[first]
    return compact(keys // symbols, keys % symbols, weights), place


def count_arcs(source: np.ndarray, symbol: np.ndarray, symbols: int) -> Arcs:
    """Equal arcs as one, with their number as weight; enough for the last depth."""
    keys = source * np.int64(symbols) + symbol
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    weights = np.diff(first, append=len(keys))
    keys = keys[first]
    return compact(keys // symbols, keys % symbols, weights)


def compact(source: np.ndarray, symbol: np.ndarray, weight: np.ndarray) -> Arcs:
    """Arcs in half the memory; no automaton of one task has 2^31 states."""
    return Arcs(source.astype(np.int32), symbol.astype(np.int32), weight)


@dataclass
class PhraseCounts:
    """A weighted acyclic automaton; ``depths[0]`` has the languages, ``depths[n]`` the n-th words."""

    symbols: pa.Array
    depths: list[Arcs]

    def size(self) -> int:
        return sum(len(d.source) for d in self.depths)

    def dump(self) -> bytes:
        """The automaton as compressed columns."""
        columns = {"symbols": pa.array([self.symbols.to_pylist()], pa.list_(pa.string()))}
        for i, arcs in enumerate(self.depths):
            steps = np.diff(arcs.source, prepend=np.int32(0))  # small numbers, which compress well
            for name, values in (("source", steps), ("symbol", arcs.symbol), ("weight", arcs.weight)):
                columns[f"{name}{i}"] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
        batch, sink = pa.record_batch(columns), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def load(cls, data: bytes) -> PhraseCounts:
        batch = pa.ipc.open_stream(data).read_next_batch()
        symbols, *flat = (column.flatten() for column in batch.columns)
        values = [column.to_numpy() for column in flat]
        return cls(symbols, [Arcs(np.cumsum(values[i], dtype=np.int32), values[i + 1], values[i + 2]) for i in range(0, len(values), 3)])

    def follow(self, depth: int, state: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """The states reached from states of a depth by the symbols; -1 where no arc leads on."""
        arcs, n = self.depths[depth], np.int64(len(self.symbols) + 1)
        keys, wanted = arcs.source.astype(np.int64) * n + arcs.symbol, state * n + symbol
        at = np.searchsorted(keys, wanted)
        found = (state >= 0) & (symbol >= 0) & (at < len(keys))
        found[found] = keys[at[found]] == wanted[found]
        return np.where(found, at, -1)

    def phrases(self, depth: int, states: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """The languages and the space-joined words that lead to states of a depth."""
        words = []
        for arcs in self.depths[depth:0:-1]:
            words.insert(0, self.symbols.take(pa.array(arcs.symbol[states])))
            states = arcs.source[states]
        return self.symbols.take(pa.array(self.depths[0].symbol[states])), pc.binary_join_element_wise(*words, " ")


def unite(parts: list[PhraseCounts]) -> PhraseCounts:
    """One automaton with all phrases of several ones and their weights added."""
    merged = pa.concat_arrays([p.symbols for p in parts]).dictionary_encode()
    codes = np.split(merged.indices.to_numpy().astype(np.int64), np.cumsum([len(p.symbols) for p in parts])[:-1])
    states, depths = [np.zeros(1, np.int64)] * len(parts), []
    for depth in range(len(parts[0].depths)):
        arcs = [p.depths[depth] for p in parts]
        joined, place = merge_arcs(
            np.concatenate([s[a.source] for s, a in zip(states, arcs, strict=True)], dtype=np.int64),
            np.concatenate([c[a.symbol] for c, a in zip(codes, arcs, strict=True)]),
            np.concatenate([a.weight for a in arcs]), len(merged.dictionary),
        )
        depths.append(joined)
        states = np.split(place, np.cumsum([len(a.source) for a in arcs])[:-1])
    return PhraseCounts(merged.dictionary, depths)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """The texts' words in small letters, the text of each, and a number shared by the words of one piece."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return pa.array([], pa.string()).dictionary_encode(), np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    kind = KIND[data]
    inside = kind == 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    text = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(kind == 2, dtype=np.int32)[starts] + text
    bounds = np.append(np.cumsum(inside, dtype=np.int32)[starts] - 1, np.int32(inside.sum())).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(SMALL[data[inside]]))
    return words.dictionary_encode(), text, piece


def count_chunk(texts: pa.Array, languages: pa.Array, longest: int, ranges: int) -> PhraseCounts:
    """An automaton of all phrases of up to ``longest`` words, with the range before the language."""
    words, text, piece = split_words(texts)
    names = languages.dictionary_encode()
    symbols = pa.concat_arrays([words.dictionary, names.dictionary, pa.array([str(r) for r in range(ranges)])])
    word = words.indices.to_numpy().astype(np.int64)
    hashed = np.fromiter((crc32(w.encode()) for w in words.dictionary.to_pylist()), np.uint64, len(words.dictionary))[word]
    language = (names.indices.to_numpy().astype(np.int64) + len(words.dictionary))[text]
    paired = np.flatnonzero(piece[1:] == piece[:-1])

    def range_of(mixed: np.ndarray) -> np.ndarray:
        return ((mixed * MIX >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)

    # Single words count in a range of their own; the beginnings of longer phrases add nothing there.
    start = np.concatenate([np.arange(len(word)), paired])
    place = np.concatenate([range_of(hashed), range_of(hashed[paired] * np.uint64(31) + hashed[paired + 1] + np.uint64(1))])
    weight = np.concatenate([np.ones(len(word), np.int64), np.zeros(len(paired), np.int64)])
    n, depths = len(symbols), []
    arcs, state = merge_arcs(np.zeros(len(start), np.int64), place + (n - ranges), weight, n)
    depths.append(arcs)
    arcs, state = merge_arcs(state, language[start], weight, n)
    depths.append(arcs)
    arcs, state = merge_arcs(state, word[start], weight, n)
    depths.append(arcs)
    start, state = paired, state[len(word) :]
    for length in range(2, longest + 1):
        if length == longest:
            depths.append(count_arcs(state, word[start + length - 1], n))
            break
        arcs, state = merge_arcs(state, word[start + length - 1], np.ones(len(start), np.int64), n)
        depths.append(arcs)
        reaches = (start + length < len(word)) & (piece[np.minimum(start + length, len(word) - 1)] == piece[start])
        start, state = start[reaches], state[reaches]
    return PhraseCounts(symbols, depths)


def cut_ranges(counts: PhraseCounts) -> Iterator[tuple[int, PhraseCounts]]:
    """The automaton below each range, without the range itself."""
    heads, *depths = counts.depths
    names = counts.symbols.take(pa.array(heads.symbol)).to_pylist()
    bounds = np.arange(len(heads.symbol) + 1)
    cuts = []
    for arcs in depths:
        before, bounds = bounds, np.searchsorted(arcs.source, bounds)
        cuts.append((before, bounds))
    for i, name in enumerate(names):
        parts = [(a.source[e[i] : e[i + 1]] - b[i], a.symbol[e[i] : e[i + 1]], a.weight[e[i] : e[i + 1]]) for a, (b, e) in zip(depths, cuts, strict=True)]
        used, codes = np.unique(np.concatenate([p[1] for p in parts]), return_inverse=True)
        at, below = 0, []
        for source, symbol, weight in parts:
            below.append(compact(source, codes[at : at + len(symbol)], weight))
            at += len(symbol)
        # Codes keep the order of the symbols, so arcs stay sorted.
        yield int(name), PhraseCounts(counts.symbols.take(pa.array(used)), below)


def _counting(longest: int, ranges: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[PhraseCounts] = []

        def hand_over() -> pa.RecordBatch:
            cut = [(r, c.dump()) for r, c in cut_ranges(unite(held))]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([r for r, _ in cut], pa.int32()), pa.array([d for _, d in cut], pa.binary())], ["range", "counts"])

        for chunk in text_chunks(batches, 1, CHUNK_BYTES):
            held.append(count_chunk(chunk.column(1), chunk.column(0), longest, ranges))
            if sum(c.size() for c in held) > MOST_ARCS:
                yield hand_over()
        if held:
            yield hand_over()

    return run


def _uniting(least: int) -> Callable:
    def listed(counts: PhraseCounts) -> Iterator[pa.RecordBatch]:
        for depth, arcs in enumerate(counts.depths):
            if depth:
                frequent = np.flatnonzero(arcs.weight >= least)
                language, phrase = counts.phrases(depth, frequent)
                weight = arcs.weight[frequent]
            else:  # all words of a language in this range
                language, weight = counts.symbols.take(pa.array(arcs.symbol)), arcs.weight
                phrase = pa.nulls(len(weight), pa.string())
            yield pa.RecordBatch.from_arrays([language, phrase, pa.array([depth] * len(weight), pa.int32()), pa.array(weight)], ["lang", "phrase", "words", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, fresh = None, [], 0
        for batch in batches:
            for place, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if place != now and held:
                    yield from listed(unite(held))
                    held, fresh = [], 0
                now = place
                held.append(PhraseCounts.load(data.as_py()))
                fresh += held[-1].size()
                if fresh > max(MOST_ARCS // 2, held[0].size()):  # so that equal phrases of many tasks are held once
                    held, fresh = [unite(held)], 0
        if held:
            yield from listed(unite(held))

    return run


def count_phrases(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """Counts per language of phrases that occur ``least`` times or more: lang, phrase, words and count.

    Rows without a phrase hold parts of the number of all words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    ranges = max(texts.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    cut = texts.mapInArrow(_counting(longest, ranges), "range int, counts binary")
    owned = cut.repartition(ranges, "range").sortWithinPartitions("range")
    return owned.mapInArrow(_uniting(least), "lang string, phrase string, words int, count long")


def _composing(longest: int) -> Callable:
    def once(answers: pa.Table) -> pa.Table:
        """One answer for each part; several ranges of a task may have asked for it."""
        return answers.group_by(["lang", "phrase"]).aggregate([("count", "max")]).rename_columns(["lang", "phrase", "count"])

    def automaton(rows: pa.Table) -> PhraseCounts:
        """The counts of parts, which arrive as rows."""
        split = pc.split_pattern(rows["phrase"].combine_chunks(), " ")
        offsets = split.offsets.to_numpy().astype(np.int64)
        lengths = np.diff(offsets)
        merged = pa.concat_arrays([split.flatten(), rows["lang"].combine_chunks()]).dictionary_encode()
        codes, n = merged.indices.to_numpy().astype(np.int64), len(merged.dictionary)
        word, count = codes[: len(codes) - len(rows)], rows["count"].to_numpy()
        path, weight = np.arange(len(rows)), np.zeros(len(rows), np.int64)
        arcs, state = merge_arcs(np.zeros(len(rows), np.int64), codes[len(codes) - len(rows) :], weight, n)
        depths = [arcs]
        for depth in range(longest - 1):
            longer = lengths[path] > depth
            path, state = path[longer], state[longer]
            ends = lengths[path] == depth + 1
            arcs, state = merge_arcs(state, word[offsets[path] - offsets[0] + depth], np.where(ends, count[path], 0), n)
            depths.append(arcs)
        return PhraseCounts(merged.dictionary, depths)

    def compose(parts: PhraseCounts, rows: pa.Table) -> pa.RecordBatch:
        """The counts of both parts of each candidate, for every place at which it can be cut."""
        split = pc.split_pattern(rows["phrase"].combine_chunks(), " ")
        offsets = split.offsets.to_numpy().astype(np.int64) - split.offsets[0].as_py()
        lengths = np.diff(offsets)

        def codes(names: pa.Array) -> np.ndarray:
            return pc.fill_null(pc.index_in(names, value_set=parts.symbols), -1).to_numpy().astype(np.int64)

        word = codes(split.flatten())
        language = parts.follow(0, np.zeros(len(rows), np.int64), codes(rows["lang"].combine_chunks()))

        def count(first: np.ndarray, last: np.ndarray) -> np.ndarray:
            state, found = language, np.zeros(len(rows), np.int64)
            for depth in range(1, longest):
                inside = first + depth <= last
                at = np.minimum(offsets[:-1] + first + depth - 1, len(word) - 1)
                state = np.where(inside, parts.follow(depth, state, word[at]), -1)
                ends = first + depth == last
                found[ends] = np.append(parts.depths[depth].weight, 0)[state[ends]]
            return found

        cuts = []
        for k in range(1, longest):
            cuts += [count(np.zeros(len(rows), np.int64), np.full(len(rows), k)), count(np.full(len(rows), k), lengths)]
        cuts = np.stack(cuts, axis=1)
        held = np.arange(cuts.shape[1]) < 2 * (lengths - 1)[:, None]
        bounds = np.concatenate([[0], np.cumsum(held.sum(axis=1))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(cuts[held]))
        columns = [rows[c].combine_chunks() for c in ("lang", "phrase", "count")]
        return pa.RecordBatch.from_arrays([*columns, lists], ["lang", "phrase", "count", "parts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        answers, parts = [], None
        for batch in batches:  # answers come first
            rows = pa.Table.from_batches([batch])
            answers.append(rows.filter(pc.field("asked")))
            if len(rows := rows.filter(~pc.field("asked"))):
                parts = parts or automaton(once(pa.concat_tables(answers)))
                yield compose(parts, rows)

    return run


def add_part_counts(candidates: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """Candidates with ``parts``: the counts of both parts for each cut, in order."""
    ranges = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = candidates.withColumn("range", F.pmod(F.xxhash64("lang", "phrase"), F.lit(ranges)).cast("int"))
    words = F.split("phrase", " ")
    cut = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(words) - 1),
        lambda k: F.array(F.array_join(F.slice(words, F.lit(1), k), " "), F.array_join(F.slice(words, k + 1, F.size(words)), " ")),
    )))
    # A part that many candidates have is asked for once by each range of them.
    asked = placed.select("range", "lang", cut.alias("phrase")).distinct()
    answered = asked.join(counts.select("lang", "phrase", "count"), ["lang", "phrase"])
    both = answered.select("range", "lang", "phrase", "count", F.lit(True).alias("asked")).unionByName(
        placed.select("range", "lang", "phrase", "count", F.lit(False).alias("asked"))
    )
    owned = both.repartition(ranges, "range").sortWithinPartitions(F.desc("asked")).select("lang", "phrase", "count", "asked")
    return owned.mapInArrow(_composing(longest), "lang string, phrase string, count long, parts array<long>")


def uncovered(candidates: DataFrame, covered: int) -> DataFrame:
    """Candidates that no longer one holds with ``covered`` percent of their count or more."""
    words = F.split("phrase", " ")
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.size(words) - 1),
        lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda at: F.array_join(F.slice(words, at, n), " ")),
    )))
    holding = candidates.where(F.size(words) > 2).select("lang", inner.alias("phrase"), "count").groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    joined = candidates.join(holding, ["lang", "phrase"], "left")
    return joined.where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("count"))).select(*candidates.columns)


def mine_phrases(docs: DataFrame, longest: int, least: int, covered: int, most: int) -> DataFrame:
    """The ``most`` best phrases of each language.

    ``docs`` has text and lang.  Returns lang, rank (from 1), phrase, a (its count), l and r
    (those of its parts at the weakest cut), n (all words of the language) and score, which
    is SCALE * a * a / (l * r), rounded down.
    """
    counts = store(count_phrases(docs, longest, least), "phrase-counts")
    totals = counts.where("phrase is null").groupBy("lang").agg(F.sum("count").alias("n"))
    phrases = counts.where("phrase is not null")
    candidates = uncovered(phrases.where("words > 1").select("lang", "phrase", "count"), covered)
    # Counts stay far below 10^16, so no product passes 38 digits.
    scores = F.expr(
        f"array_min(transform(sequence(0, size(parts) - 1, 2), i -> struct("
        f"cast(count as decimal(16,0)) * cast(count as decimal(16,0)) * {SCALE} div (cast(parts[i] as decimal(16,0)) * cast(parts[i + 1] as decimal(16,0))) as score, "
        f"i as cut, parts[i] as l, parts[i + 1] as r)))"
    )
    scored = add_part_counts(candidates, phrases, longest).withColumn("best", scores)
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("count"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("count").alias("a"), "best.l", "best.r", "n", "best.score"
    )
