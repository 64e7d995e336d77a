"""Filter audits, phrase mining and exact copies against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridlake.llm import exact_copies, filter_audit, phrases

SCHEMA = "doc_id long, text string, lang string, content string, size long, digest string, part string, outcome int"


def further(rows):
    """Rows with further columns, whose names clash with those of the operators."""
    return [(*row, "x", 7, "x", "x", 7) for row in rows]


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(9)
    words = ["Ab", "cd", "é.f", "G", "h;", "iii", "#", "k l", "MM", "n"]
    texts = []
    for _ in range(150):
        some = pick.sample(words, pick.randint(1, 6))
        texts.append("".join(w + pick.choice([" ", "  ", "\t", "\n", " "]) for w in pick.choices(some, k=pick.choice([3, 40, 130]))))
    texts += [pick.choice(["", None, " \n", "word " * 3000, texts[3], texts[3].replace(" ", "\t")]) for _ in range(60)]
    pick.shuffle(texts)
    return [(i, t, pick.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(further(rows), SCHEMA).repartition(3).cache()


def failures(rows):
    seen = set()
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield doc_id, lang or "", {
            f for f, fails in zip("ABCDE", (
                len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                re.search(r"[#$%&*|]", text), text in seen,
            ), strict=True) if fails
        }
        seen.add(text)


def test_filter_audit_matches_filters_run_in_every_order(spark, docs, rows):
    labels = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, len(rows), 2)}
    table = spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    found = {
        (r["part"], r["filter_order"], r["step"]): tuple(r[m] for m in filter_audit.MEASURES)
        for r in filter_audit.audit_filters(docs, table, F.col("lang")).collect()
    }
    expected, total = {}, Counter()
    failing = list(failures(rows))
    for part in {lang for _, lang, _ in failing}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, lang, f in failing if lang == part]
            every = left
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in f for _, f in every) - len(gone), sum(f == {name} for _, f in every),
                    sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone),
                )
    assert found == {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def best_phrases(rows, longest, least, covered, most):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        out = []
        for p, a in frequent.items():
            longer = (q for q, b in frequent.items() if len(q) > len(p) and 100 * b >= covered * a)
            if not any(q[i : i + len(p)] == p for q in longer for i in range(len(q))):
                score, _, left, right = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                out.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(out)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize(("longest", "covered", "most"), [(3, 50, 40), (4, 90, 1000), (2, 50, 5)])
def test_phrases_match_a_plain_count(docs, rows, longest, covered, most):
    found = phrases.mine_phrases(docs, longest, 10, covered, most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(best_phrases(rows, longest, 10, covered, most))


def test_automata_unite_to_the_counts_of_all_texts(monkeypatch, docs, rows):
    import pyarrow as pa

    texts, lang = pa.array([t for _, t, _ in rows]), pa.array(["en"] * len(rows))
    whole = phrases.count_chunk(texts, lang, 3, 5)
    united = phrases.unite([phrases.PhraseCounts.load(phrases.count_chunk(texts[i : i + 50], lang[i : i + 50], 3, 5).dump()) for i in range(0, len(rows), 50)])
    for depth in range(2, 5):
        counts = []
        for automaton in (whole, united):
            names, spelled = automaton.phrases(depth, np.arange(len(automaton.depths[depth].source)))
            counts.append(sorted(zip(names.to_pylist(), spelled.to_pylist(), automaton.depths[depth].weight.tolist(), strict=True)))
        assert counts[0] == counts[1]


def test_copies_match_a_dictionary_of_texts(docs, rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r["doc_id"]: tuple(r)[1:] for r in exact_copies.mark_copies(docs).collect()} == expected


def test_copies_of_rows_without_ids(spark):
    found = exact_copies.mark_copies(spark.createDataFrame([(None, "a"), (4, "a"), (4, "a"), (None, "b"), (None, "b")], "doc_id long, text string"))
    kept = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in found.collect()), key=str)
    assert kept == sorted([(None, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True), (None, None, 2, True), (None, None, 2, True)], key=str)


def test_texts_with_one_key_stay_apart():
    import pyarrow as pa

    entries = pa.RecordBatch.from_arrays(
        [pa.array([5, 5, 5, 5, 6]), pa.array([b"a", b"b", b"a", b"b", b"c"]), pa.array(["x", "y", "x", "y", "z"]), pa.array([9, 4, 3, 8, 1]), pa.array([1, 1, 2, 1, 1])],
        ["key", "digest", "text", "id", "size"],
    )
    found = pa.Table.from_batches(exact_copies._chain(iter([entries[:2], entries[2:]]))).to_pylist()
    assert found == [{"digest": b"a", "least": 3, "size": 3}, {"digest": b"b", "least": 4, "size": 2}]


def test_directory_doubles_until_buckets_fit():
    sizes = np.array([9, 1, 1, 1, 0, 0, 1, 1])
    directory = exact_copies.build_directory(sizes, 4)
    per_bucket = np.bincount(np.repeat(directory, len(sizes) // len(directory)), sizes)
    assert len(directory) == 8 and sorted(per_bucket) == [1, 2, 2, 9]
    assert exact_copies.build_directory(sizes, 100).tolist() == [0]


def test_statistics_of_an_empty_table(spark, docs):
    none = docs.where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(none, labels, F.col("lang")).count() == 0
    assert phrases.mine_phrases(none, 3, 10, 50, 10).count() == 0
    assert exact_copies.mark_copies(none).count() == 0
