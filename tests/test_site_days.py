"""Site days follow the site's own clock."""

from __future__ import annotations

import datetime as dt
import os

from gridlake.plans import energy
from tests.topics import msg, reading, site, write_topic


def test_days_are_cut_in_the_sites_time_zone(spark, scratch):
    folder = os.path.join(scratch, "topics")
    zones = {"S1": "Europe/Berlin", "S2": "europe/berlin", "S3": None, "S4": "America/New_York", "S5": "ROC"}
    write_topic(spark, folder, "sites", [msg(i, "r", site(i, s) | {"timezone": z}) for i, (s, z) in enumerate(zones.items())])
    # In Berlin the first two readings lie on both sides of midnight in summer; S9 has no site row.
    times = [("S1", "2024-07-01T21:59:59Z"), ("S1", "2024-07-01T22:00:00Z"), *((s, "2024-07-01T23:30:00Z") for s in ("S2", "S3", "S5", "S9")), ("S4", "2024-01-02T04:59:59Z")]
    write_topic(spark, folder, "iot_telemetry", [msg(i, "c", reading(i, t, power=1.5, site=s)) for i, (s, t) in enumerate(times)])
    expected = {
        ("S1", dt.date(2024, 7, 1), "Europe/Berlin", 1.5, 1), ("S1", dt.date(2024, 7, 2), "Europe/Berlin", 1.5, 1),
        ("S2", dt.date(2024, 7, 1), "UTC", 1.5, 1), ("S3", dt.date(2024, 7, 1), "UTC", 1.5, 1), ("S5", dt.date(2024, 7, 1), "UTC", 1.5, 1), ("S9", dt.date(2024, 7, 1), "UTC", 1.5, 1),
        ("S4", dt.date(2024, 1, 1), "America/New_York", 1.5, 1),
    }
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert {tuple(r) for r in energy.site_timezone_daily_energy(spark, folder).collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
