"""Builders for small change topics written as Parquet, for tests.

Every row here is made up for the tests; none comes from a real system.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from gridlake import entities as E
from gridlake.sources.topics import MESSAGE_SCHEMA

BASE_TIME = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def reading(id, timestamp, power=1.0, temperature=20.0, mode="running", asset="A1", sensor="N1",
            building="B1", site="S1", humidity=40.0, pressure=1000.0, vibration=0.1, ingested_at=None):
    return {
        "uuid": f"u-{id}", "id": id, "timestamp": timestamp, "site_id": site, "building_id": building,
        "asset_id": asset, "sensor_id": sensor, "temperature": temperature, "humidity": humidity,
        "pressure": pressure, "vibration": vibration, "power_consumption": power, "operating_mode": mode,
        "ingested_at": ingested_at or timestamp,
    }


def event(id, timestamp, asset="A1", event_type="Fault", severity="High", message="m", ingested_at=None):
    return {
        "uuid": f"e-{id}", "id": id, "event_id": f"EV-{id}", "timestamp": timestamp, "asset_id": asset,
        "event_type": event_type, "severity": severity, "message": message, "ingested_at": ingested_at or timestamp,
    }


def asset(id, asset_id, parent=None, site="S1", name=None, kind="Pump"):
    return {
        "uuid": f"a-{id}", "id": id, "asset_id": asset_id, "asset_name": name or f"name-{asset_id}",
        "asset_type": kind, "manufacturer": None, "installation_date": 19000, "site_id": site,
        "parent_asset_id": parent, "created_at": "2023-01-01T00:00:00Z",
    }


def site(id, site_id, name=None):
    return {
        "uuid": f"s-{id}", "id": id, "site_id": site_id, "site_name": name or f"site {site_id}", "address": None,
        "city": "c", "country": "x", "timezone": "UTC", "created_at": "2023-01-01T00:00:00Z",
    }


def msg(offset, op, after=None, before=None, key_id=None, raw=None, tombstone=False, partition=0, broker_time=None):
    """One broker message; ``raw`` overrides the value text, ``tombstone`` makes it NULL."""
    kid = key_id if key_id is not None else (after or before or {}).get("id", 0)
    if tombstone:
        value = None
    elif raw is not None:
        value = raw.encode()
    else:
        value = json.dumps({"before": before, "after": after, "source": {"table": "t"}, "op": op, "ts_ms": 0}).encode()
    when = broker_time or BASE_TIME + dt.timedelta(seconds=offset)
    return (json.dumps({"id": kid}).encode(), value, "test.topic", partition, offset, when)


def write_topic(spark: SparkSession, folder: str, name: str, messages: list[tuple], part: str | None = None) -> None:
    """Write messages as the topic table of ``name`` in ``folder`` (or as one file of a
    topic folder when ``part`` is given, for streams)."""
    ent = E.entity(name)
    df = spark.createDataFrame(messages, MESSAGE_SCHEMA).coalesce(1)
    if part is None:
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{ent.topic_table}.parquet"))
    else:
        df.write.mode("overwrite").parquet(os.path.join(folder, "_staging", part))
        staged = os.path.join(folder, "_staging", part)
        target = os.path.join(folder, ent.topic_table)
        os.makedirs(target, exist_ok=True)
        for f in os.listdir(staged):
            if f.endswith(".parquet"):
                os.replace(os.path.join(staged, f), os.path.join(target, f"{part}.parquet"))


def empty_topics(spark: SparkSession, folder: str, except_: tuple[str, ...] = ()) -> None:
    for name in E.ENTITIES:
        if name not in except_:
            write_topic(spark, folder, name, [])


# The changelog of one asset: duplicates, an hour boundary, a missing value, a
# correction, a day boundary with wrong case, a delete, a tombstone and junk.
CHANGELOG = [
    msg(0, "c", reading(1, "2024-01-01T10:05:00Z", power=1.5, temperature=20.0)),
    msg(1, "c", reading(2, "2024-01-01T10:55:00Z", power=2.5, temperature=22.0, mode="idle")),
    msg(2, "c", reading(2, "2024-01-01T10:55:00Z", power=2.5, temperature=22.0, mode="idle")),
    msg(3, "c", reading(3, "2024-01-01T11:00:00Z", power=4.0, temperature=24.0)),
    msg(4, "c", reading(4, "2024-01-01T11:10:00Z", power=9.0, temperature=None)),
    msg(5, "u", reading(1, "2024-01-01T10:05:00Z", power=3.5, temperature=20.0),
        before=reading(1, "2024-01-01T10:05:00Z", power=1.5, temperature=20.0)),
    msg(6, "c", reading(5, "2024-01-02T00:00:00Z", power=8.0, temperature=18.0, mode="Running")),
    msg(7, "d", None, before=reading(3, "2024-01-01T11:00:00Z", power=4.0, temperature=24.0)),
    msg(8, None, key_id=3, tombstone=True),
    msg(9, None, key_id=9, raw="{oops"),
]
