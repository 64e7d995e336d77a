"""Plan shape: no Python UDFs, no cartesian products, pruned scans, partial aggregation."""

from __future__ import annotations

import pytest

from gridlake.plans import audits, energy, faults, monitoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    energy.hourly_energy, energy.top_energy_assets, energy.abnormal_site_energy, energy.telemetry_outliers,
    faults.site_daily_faults, audits.reading_consistency, audits.audit_foreign_keys,
    monitoring.late_arrivals, energy.site_daily_rollup,
])
def test_no_python_or_cartesian(spark, data_dir, query):
    text = plan_text(query(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_scan_reads_only_message_columns(spark, data_dir):
    text = plan_text(energy.hourly_energy(spark, f"{data_dir}/sf0.001"))
    assert "topic" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_aggregates_partially_before_shuffle(spark, data_dir):
    df = energy.hourly_energy(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_" in text


def test_run_date_filter_prunes_bronze_partitions(spark, scratch):
    import os

    from gridlake.jobs import batch
    from gridlake.sources.lake import Lake
    from tests.topics import CHANGELOG, write_topic

    topics = os.path.join(scratch, "topics")
    write_topic(spark, topics, "iot_telemetry", CHANGELOG)
    lake = Lake(os.path.join(scratch, "lake"))
    for day in ("2025-03-30", "2025-03-31"):
        batch.extract_to_bronze(spark, topics, lake, "iot_telemetry", run_date=day)
    df = batch.read_bronze(spark, lake, "iot_telemetry", "20250331")
    files = df.inputFiles()
    assert files and all("/load_date=20250331/" in f for f in files)
    assert df.count() == len(CHANGELOG)
