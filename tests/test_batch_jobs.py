"""Batch jobs: stage order, rerun idempotence and partition isolation."""

from __future__ import annotations

import os

import pytest

from gridlake.jobs import batch as B
from gridlake.sources.lake import Lake
from tests.topics import CHANGELOG, asset, empty_topics, msg, site, write_topic


@pytest.fixture
def topics(spark, scratch):
    folder = os.path.join(scratch, "topics")
    empty_topics(spark, folder, except_=("iot_telemetry", "assets", "sites"))
    write_topic(spark, folder, "iot_telemetry", CHANGELOG)
    write_topic(spark, folder, "assets", [msg(0, "r", asset(1, "A1"))])
    write_topic(spark, folder, "sites", [msg(0, "r", site(1, "S1"))])
    return folder


def _snapshot(spark, lake):
    return sorted(tuple(r) for r in B.table_counts(spark, lake).collect())


def test_full_run_writes_26_tables_and_rerun_changes_nothing(spark, scratch, topics):
    lake = Lake(os.path.join(scratch, "lake"))
    B.run_pipeline(spark, topics, lake)
    first = _snapshot(spark, lake)
    assert len(first) == 26
    counts = {t: n for _, t, n in first}
    assert counts["bronze_iot_telemetry"] == len(CHANGELOG)
    assert counts["silver_iot_telemetry"] == 4 and counts["quarantine_iot_telemetry"] == 4
    assert counts["fact_hourly_energy"] == 3 and counts["dim_assets"] == 1 and counts["quarantine_sites"] == 0
    B.run_pipeline(spark, topics, lake)
    assert _snapshot(spark, lake) == first


def test_other_run_dates_stay_untouched(spark, scratch, topics):
    lake = Lake(os.path.join(scratch, "lake"))
    B.extract_to_bronze(spark, topics, lake, "iot_telemetry", run_date="2025-03-30")
    B.extract_to_bronze(spark, topics, lake, "iot_telemetry", run_date="2025-03-31")
    assert B.read_bronze(spark, lake, "iot_telemetry", "20250330").count() == len(CHANGELOG)
    assert B.read_bronze(spark, lake, "iot_telemetry", "20250331").count() == len(CHANGELOG)


def test_empty_rejects_replace_earlier_quarantine(spark, scratch, topics):
    lake = Lake(os.path.join(scratch, "lake"))
    B.extract_to_bronze(spark, topics, lake, "iot_telemetry")
    B.gate_to_silver(spark, lake, "iot_telemetry")
    assert B.read_quarantine(spark, lake, "iot_telemetry", "20250331").count() == 4
    write_topic(spark, topics, "iot_telemetry", CHANGELOG[:2])
    B.extract_to_bronze(spark, topics, lake, "iot_telemetry")
    B.gate_to_silver(spark, lake, "iot_telemetry")
    assert B.read_quarantine(spark, lake, "iot_telemetry", "20250331").count() == 0


def test_unknown_entity_is_rejected(spark, scratch):
    with pytest.raises(ValueError):
        B.publish_dimension(spark, Lake(scratch), "iot_telemetry")
    with pytest.raises(ValueError):
        B.publish_dimension(spark, Lake(scratch), "customers")


def test_gold_views_answer_sql(spark, scratch, topics):
    from gridlake.plans import energy

    lake = Lake(os.path.join(scratch, "lake"))
    B.run_pipeline(spark, topics, lake)
    assert "fact_hourly_energy" in B.register_gold_views(spark, lake)
    busiest = spark.sql("SELECT asset_id, hour FROM fact_hourly_energy ORDER BY total_power_consumption DESC, asset_id, hour LIMIT 3")
    hours = energy.hourly_energy(spark, topics).orderBy("total_power_consumption", ascending=False).limit(1).collect()
    assert busiest.first()["hour"] == hours[0]["hour"]


def test_rerun_drops_dates_that_no_longer_have_rows(spark, scratch):
    from gridlake.sources.lake import overwrite_table

    table = os.path.join(scratch, "table")
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in ("20240101", "20240102"):
            overwrite_table(spark.createDataFrame([(1, day)], "id int, load_date string"), table, "load_date")
        assert spark.read.parquet(table).count() == 1
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
