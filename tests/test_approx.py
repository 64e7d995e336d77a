"""Approximate queries against brute force, within their stated error."""

from __future__ import annotations

import bisect

import pytest
from pyspark.sql import functions as F

from gridlake.functions.timeutil import utc_day
from gridlake.plans import base, monitoring


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_reporting_assets_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = {(r["site_id"], r["day"]): r["reporting_assets"] for r in monitoring.approx_reporting_assets(spark, folder).collect()}
    readings = base.readings(spark, folder)
    exact = {
        (r["site_id"], r["day"]): r["n"]
        for r in readings.groupBy("site_id", utc_day("timestamp").alias("day")).agg(F.countDistinct("asset_id").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("hours", [1, 6])
def test_reporting_gaps_match_brute_force(spark, data_dir, hours):
    folder = f"{data_dir}/sf0.01"
    got = {(r["sensor_id"], r["gap_start"], r["gap_end"]): r["gap_seconds"]
           for r in monitoring.sensor_reporting_gaps(spark, folder, hours).collect()}
    by_sensor = {}
    for r in base.readings(spark, folder).select("sensor_id", "timestamp").collect():
        by_sensor.setdefault(r["sensor_id"], []).append(r["timestamp"])
    expected = {}
    for sensor, times in by_sensor.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            secs = int(b.timestamp()) - int(a.timestamp())
            if secs > hours * 3600:
                expected[(sensor, a, b)] = secs
    assert got == expected
