"""Small hand-made cases with known answers for the gate, silver and the metrics."""

from __future__ import annotations

import datetime as dt

import pytest

from gridlake.plans import energy, faults
from tests.topics import CHANGELOG, asset, empty_topics, event, msg, reading, site, write_topic


def utc(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)


@pytest.fixture
def changelog(spark, scratch):
    empty_topics(spark, scratch, except_=("iot_telemetry",))
    write_topic(spark, scratch, "iot_telemetry", CHANGELOG)
    return scratch


def test_hourly_energy_uses_latest_versions(spark, changelog):
    got = {r["hour"]: r["total_power_consumption"] for r in energy.hourly_energy(spark, changelog).collect()}
    assert got == {utc("2024-01-01T10:00:00Z"): 6.0, utc("2024-01-01T11:00:00Z"): 4.0, utc("2024-01-02T00:00:00Z"): 8.0}


def test_environment_and_utilization(spark, changelog):
    env = {r["hour"]: r for r in energy.hourly_environment(spark, changelog).collect()}
    assert env[utc("2024-01-01T10:00:00Z")]["avg_temperature"] == 21.0
    util = {r["day"]: (r["running_readings"], r["total_readings"]) for r in energy.daily_utilization(spark, changelog).collect()}
    assert util == {dt.date(2024, 1, 1): (2, 3), dt.date(2024, 1, 2): (0, 1)}


def test_fault_severities(spark, scratch):
    empty_topics(spark, scratch, except_=("events",))
    ts = "2024-01-05T08:00:00Z"
    write_topic(spark, scratch, "events", [
        msg(0, "c", event(1, ts, severity="High")), msg(1, "c", event(2, ts, severity="High")),
        msg(2, "c", event(3, ts, severity="Low")), msg(3, "c", event(4, ts, severity="Critical")),
        msg(4, "c", event(5, ts, event_type="Alarm", severity="High")),
        msg(5, "c", event(6, ts, event_type="fault", severity="High")),
    ])
    (row,) = faults.daily_faults(spark, scratch).collect()
    assert (row["fault_count"], row["high_severity_count"], row["medium_severity_count"], row["low_severity_count"]) == (4, 2, 0, 1)


def test_frequent_faults_window(spark, scratch):
    empty_topics(spark, scratch, except_=("events", "assets"))
    write_topic(spark, scratch, "assets", [msg(i, "r", asset(i, a)) for i, a in enumerate(["X", "Y", "Z"])])
    evs, off = [], 0
    for a, day, n in (("X", "2024-01-01", 11), ("Y", "2024-01-15", 10), ("Z", "2023-12-31", 11)):
        for _ in range(n):
            off += 1
            evs.append(msg(off, "c", event(off, f"{day}T09:00:00Z", asset=a)))
    write_topic(spark, scratch, "events", evs)
    got = [r["asset_id"] for r in faults.frequent_fault_assets(spark, scratch, as_of="2024-01-31").collect()]
    assert got == ["X"]


def test_abnormal_site_days(spark, scratch):
    empty_topics(spark, scratch, except_=("iot_telemetry", "sites"))
    write_topic(spark, scratch, "sites", [msg(i, "r", site(i, s)) for i, s in enumerate(["X", "Y", "Z"])])
    totals = {"X": [10, 10, 10, 10, 10, 100], "Y": [10, 10, 10, 10, 100], "Z": [10] * 6}
    rows, off = [], 0
    for s, days in totals.items():
        for d, p in enumerate(days):
            off += 1
            rows.append(msg(off, "c", reading(off, f"2024-01-{d + 1:02d}T12:00:00Z", power=float(p), site=s)))
    write_topic(spark, scratch, "iot_telemetry", rows)
    got = energy.abnormal_site_energy(spark, scratch).collect()
    assert [(r["site_id"], r["day"]) for r in got] == [("X", dt.date(2024, 1, 6))]
    assert got[0]["avg_energy"] == 25.0 and abs(got[0]["stddev_energy"] - 36.7423) < 1e-4


def test_top_energy_ties_break_on_asset_id(spark, scratch):
    empty_topics(spark, scratch, except_=("iot_telemetry", "assets"))
    write_topic(spark, scratch, "assets", [msg(i, "r", asset(i, a)) for i, a in enumerate(["B", "A", "C"])])
    write_topic(spark, scratch, "iot_telemetry", [
        msg(i, "c", reading(i, "2024-01-01T10:00:00Z", power=5.0, asset=a)) for i, a in enumerate(["B", "A", "C"])
    ])
    got = [r["asset_id"] for r in energy.top_energy_assets(spark, scratch, k=2).collect()]
    assert got == ["A", "B"]
