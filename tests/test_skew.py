"""A hot asset with half of all readings: with broadcasts off and skew handling forced on, the
sort-merge plan gives the same whole result as the default plan."""

from __future__ import annotations

import contextlib

from gridlake.plans import energy
from tests.topics import empty_topics, msg, reading, write_topic


@contextlib.contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_asset_results_are_whole_without_broadcast(spark, scratch):
    empty_topics(spark, scratch, except_=("iot_telemetry",))
    rows = []
    for i in range(4000):
        hot = i % 2 == 0
        asset = "HOT" if hot else f"A{i % 37}"
        power = 1000.0 if i == 10 else float(i % 7)
        rows.append(msg(i, "c", reading(i, f"2024-01-0{1 + i % 5}T{i % 24:02d}:00:00Z", power=power, asset=asset)))
    write_topic(spark, scratch, "iot_telemetry", rows)
    expected = sorted(tuple(r) for r in energy.telemetry_outliers(spark, scratch).collect())
    with conf(spark, **{
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "8",
    }):
        df = energy.telemetry_outliers(spark, scratch)
        got = sorted(tuple(r) for r in df.collect())
        plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert got == expected and any(r[1] == "HOT" for r in got)


def test_salted_join_equals_plain_join(spark):
    import pytest

    from gridlake.operators.skew import salted_join

    large = spark.createDataFrame([(i, "HOT" if i % 3 else f"K{i % 5}") for i in range(300)], "id long, k string")
    small = spark.createDataFrame([("HOT", 1), ("K1", 2), ("K2", 3)], "k string, v int")
    for how in ("inner", "left"):
        plain = sorted(tuple(r) for r in large.join(small, ["k"], how).select("id", "k", "v").collect())
        salted = sorted(tuple(r) for r in salted_join(large, small, ["k"], how, salt_by=["id"], buckets=7).select("id", "k", "v").collect())
        assert salted == plain
    with pytest.raises(ValueError):
        salted_join(large, small, ["k"], "right")
