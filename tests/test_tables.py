"""Jobs that write one table: what they return is in the lake, and equals the plan it comes from."""

from __future__ import annotations

import os

import pytest

from gridlake.jobs import batch as B
from gridlake.jobs import tables
from gridlake.plans import energy, faults
from gridlake.sources.lake import Lake
from tests.topics import CHANGELOG, event, msg, write_topic

GOLD = {
    "fact_hourly_energy": (tables.hourly_energy, energy.hourly_energy),
    "fact_hourly_environment": (tables.hourly_environment, energy.hourly_environment),
    "fact_daily_utilization": (tables.daily_utilization, energy.daily_utilization),
    "fact_daily_faults": (tables.daily_faults, faults.daily_faults),
}


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture
def topics(spark, scratch):
    write_topic(spark, scratch, "iot_telemetry", CHANGELOG)
    days = [msg(i, "c", event(i, f"2024-01-0{1 + i}T23:30:00Z")) for i in range(3)]
    write_topic(spark, scratch, "events", [*days, msg(3, None, raw="{oops")])
    return scratch


@pytest.mark.parametrize("table", GOLD)
def test_gold_is_written_by_event_date(spark, topics, table):
    job, plan = GOLD[table]
    lake = os.path.join(topics, "lake")
    for _ in range(2):  # a second run replaces the table
        assert rows(job(spark, topics, lake)) == rows(plan(spark, topics))
    written = B.read_gold(spark, Lake(lake), table)
    time = "hour" if "hour" in written.columns else "day"
    dates = {(r["load_date"], r[time].strftime("%Y%m%d")) for r in written.select("load_date", f"{time}").collect()}
    assert len(dates) > 1 and all(a == b for a, b in dates)
