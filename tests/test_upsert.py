"""Laws of the keyed upsert and of the dimension tables."""

from __future__ import annotations

from gridlake.operators.latest import keyed_upsert


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1, 10), ("b", 2, 20)], "k string, v int, o int")
    source = spark.createDataFrame([("b", 3, 30), ("c", 4, 40), ("c", 5, 50)], "k string, v int, o int")
    once = keyed_upsert(target, source, ["k"], order=["o"])
    twice = keyed_upsert(once, source, ["k"], order=["o"])
    assert _rows(once) == [("a", 1, 10), ("b", 3, 30), ("c", 5, 50)]
    assert _rows(twice) == _rows(once)


def test_older_source_never_replaces_newer_target(spark):
    target = spark.createDataFrame([("a", 9, 90)], "k string, v int, o int")
    source = spark.createDataFrame([("a", 1, 10)], "k string, v int, o int")
    assert _rows(keyed_upsert(target, source, ["k"], order=["o"])) == [("a", 9, 90)]


def test_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, 1)], "k string, v int")
    source = spark.createDataFrame([(None, 2), ("a", 3)], "k string, v int")
    assert keyed_upsert(target, source, ["k"]).count() == 3
    assert keyed_upsert(target, source, ["k"], order=["v"]).count() == 3
