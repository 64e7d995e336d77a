"""Histories, restatements and bursts against plain restatements over random rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from gridlake import entities as E
from gridlake.jobs import batch
from gridlake.operators import bursts, history
from gridlake.plans import energy
from tests.topics import asset, empty_topics, msg, reading, write_topic

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%SZ")


def naive(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=None)


@pytest.mark.parametrize("min_faults,window", [(1, 600), (2, 0), (3, 3600), (5, 200_000)])
def test_bursts_join_overlapping_clusters(spark, min_faults, window):
    pick = random.Random(min_faults)
    rows = [(i, pick.choice("AB"), START + dt.timedelta(seconds=pick.choice([0, 1, 60]) * pick.randint(0, 6000)),
             pick.choice(["Fault", "Fault", "fault"]), pick.choice(["High", "Low"])) for i in range(400)]
    expected = set()
    for name in "AB":
        times = sorted((t, severity == "High") for _, a, t, kind, severity in rows if a == name and kind == "Fault")
        # Every widest cluster that starts at a fault, joined while they share faults.
        groups: list[list[int]] = []
        for i in range(len(times)):
            last = max(j for j in range(i, len(times)) if (times[j][0] - times[i][0]).total_seconds() <= window)
            if last - i + 1 >= min_faults:
                if groups and i <= groups[-1][1]:
                    groups[-1][1] = max(last, groups[-1][1])
                else:
                    groups.append([i, last])
        expected |= {(name, naive(times[a][0]), naive(times[b][0]), b - a + 1, sum(h for _, h in times[a : b + 1])) for a, b in groups}
    events = spark.createDataFrame(rows, "id long, asset_id string, timestamp timestamp, event_type string, severity string")
    found = bursts.fault_bursts(events, min_faults, window).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.fixture
def moving(spark, scratch):
    """Assets that change type and vanish, and readings corrected long after their day."""
    pick = random.Random(9)
    changes, readings = [], []
    for i in range(80):
        row = asset(1, f"A{pick.randint(1, 3)}", kind=pick.choice(["Pump", "Fan"]))
        when = START + dt.timedelta(hours=pick.randint(0, 90))
        changes.append(msg(i, *(("d", None, row) if pick.random() < 0.2 else ("u", row)), broker_time=when))
    for i in range(300):
        row = reading(pick.randint(1, 60), iso(START + dt.timedelta(hours=pick.randint(-5, 90))), power=pick.randint(1, 9) / 8,
                      asset=f"A{pick.randint(1, 4)}", site=pick.choice(["S1", "S2"]))
        readings.append(msg(i, "u", row, broker_time=START + dt.timedelta(hours=pick.randint(0, 150))))
    empty_topics(spark, scratch, except_=("assets", "iot_telemetry"))
    write_topic(spark, scratch, "assets", changes)
    write_topic(spark, scratch, "plant_assets", [msg(0, "c", asset(1, "P1")), msg(1, "c", asset(1, "P1"))])
    write_topic(spark, scratch, "iot_telemetry", readings)
    return scratch, changes, readings


def decoded(messages: list[tuple]) -> list[tuple]:
    import json

    return [(when, offset, json.loads(value)) for _, value, _, _, offset, when in sorted(messages, key=lambda m: (m[5], m[4]))]


def test_history_opens_and_closes_versions(spark, moving):
    folder, changes, readings = moving
    held: dict[str, list] = defaultdict(list)
    for when, _, value in decoded(changes):
        row = value["after"] or value["before"]
        past = held[row["asset_id"]]
        still_open = bool(past) and past[-1][1] is None
        if still_open and value["op"] != "d" and past[-1][2] == row["asset_type"]:
            continue
        if still_open:
            past[-1][1] = naive(when)
        if value["op"] != "d":
            past.append([naive(when), None, row["asset_type"]])
    expected = {(a, i, *v) for a, past in held.items() for i, v in enumerate(past, start=1)}
    found = batch.dimension_history(spark, folder)
    rows = found.where("entity = 'assets'").select("asset_id", "version", "valid_from", "valid_to", "asset_type").collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert found.where("entity = 'plant_assets'").count() == 1

    latest = {value["after"]["id"]: value["after"] for _, _, value in decoded(readings)}
    totals: dict[tuple, list[float]] = defaultdict(list)
    for row in latest.values():
        past = held.get(row["asset_id"], [])
        before = [v for v in past if iso(v[0]) <= row["timestamp"]] or past[:1]
        totals[row["timestamp"][:10], before[-1][2] if before else None].append(row["power_consumption"])
    by_type = {(str(r["day"]), r["asset_type"]): (r["energy"], r["readings"]) for r in energy.energy_by_type_as_was(spark, folder).collect()}
    assert by_type == {k: (sum(v), len(v)) for k, v in totals.items()}


def test_restatements_compare_the_report_with_the_final_figure(spark, moving):
    folder, _, readings = moving

    def daily(until: dt.datetime | None) -> dict[tuple, list[float]]:
        latest = {v["after"]["id"]: v["after"] for when, _, v in decoded(readings) if until is None or when < until}
        out: dict[tuple, list[float]] = defaultdict(list)
        for row in latest.values():
            out[row["site_id"], row["timestamp"][:10]].append(row["power_consumption"])
        return out

    final, expected = daily(None), {}
    for day in range(-1, 5):
        start = START + dt.timedelta(days=day)
        reported = daily(start + dt.timedelta(days=1, hours=7))
        for name in ("S1", "S2"):
            key = (name, str(start.date()))
            a, b = reported.get(key, []), final.get(key, [])
            if a or b:
                expected[key] = (sum(a) if a else None, sum(b) if b else None, sum(b) - sum(a), len(a), len(b))
    found = energy.site_energy_restatements(spark, folder, grace=7 * 3600).collect()
    assert {(r["site_id"], str(r["day"])): tuple(r)[2:] for r in found} == expected


def test_history_of_no_messages_is_empty(spark, scratch):
    from gridlake.plans import base

    empty_topics(spark, scratch)
    assert history.versions(base.gated(spark, scratch, "assets"), E.ASSETS).count() == 0
