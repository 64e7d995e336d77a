"""Encoded measures, and the repair of readings that were rejected for them."""

from __future__ import annotations

import base64
import os

from pyspark.sql import functions as F

from gridlake.jobs import batch as B
from gridlake.jobs.repair import repair_encoded_readings, repair_readings
from gridlake.operators.encoded import is_encoded, plain_number
from gridlake.sources.lake import Lake
from tests.topics import msg, reading, write_topic


def encoded(number: int, size: int | None = None) -> str:
    size = size or number.bit_length() // 8 + 1
    return base64.b64encode(number.to_bytes(size, "big", signed=True)).decode()


def test_numbers_of_any_size_and_sign(spark):
    numbers = [0, 1, -1, 127, 128, -128, -129, 255, 256, 2000, -2000, 2**63 - 1, -(2**63), 2**64, 2**118 + 1, -(2**118) - 1, 3**90, -(3**200)]
    cases = [(encoded(n, size), n / 1000) for n in numbers for size in (None, 45)]
    rows = spark.createDataFrame(cases, "text string, number double")
    found = rows.select("text", "number", is_encoded("text"), plain_number("text", 3).cast("double").alias("got")).collect()
    for text, number, known, got in found:
        assert known or text.isdigit(), text
        assert got == number, (text, number, got)


def test_what_is_encoded(spark):
    texts = {"B9A=": True, "12.5": False, "1234": False, "": False, None: False, "====": False, "A===": False, "B9A": False, "B9 =": False, "+AAA": True, "B9A=\n": False, "NaN": False}
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r[0]: r[1] for r in rows.select("text", is_encoded("text")).collect()} == texts


def test_repaired_readings_join_silver_and_gold_and_leave_quarantine(spark, scratch):
    day = "2024-01-01T10:{:02}:00Z"
    messages = [
        msg(0, "c", reading(1, day.format(1), power=encoded(1500), temperature=encoded(2000))),
        msg(1, "c", reading(2, day.format(2), power=encoded(2500))),
        msg(2, "u", reading(2, day.format(2), power=7.0)),  # a later clean version stays
        msg(3, "c", reading(3, day.format(3), power=3.0)),
        msg(4, "u", reading(3, "2024-01-02T10:00:00Z", power=encoded(-4000))),  # a later repaired one wins and moves
        msg(5, "c", reading(4, day.format(4), power=encoded(1), temperature=None)),
        msg(6, "c", reading(5, day.format(5), power="much")),  # base64 by its form
        msg(7, "c", reading(6, day.format(6), power="a lot")),
        msg(8, "c", reading(1, day.format(1), power=encoded(1500), temperature=encoded(2000))),
        msg(9, None, key_id=9, raw="{oops"),
    ]
    write_topic(spark, scratch, "iot_telemetry", messages)
    lake = Lake(os.path.join(scratch, "lake"))
    found = {r["id"]: r for r in repair_encoded_readings(spark, scratch, lake.root).collect()}
    assert {i: (r["power_consumption"], r["temperature"], r["source_offset"]) for i, r in found.items()} == {
        1: (1.5, 20.0, 8), 3: (-4.0, 20.0, 4), 5: (int.from_bytes(base64.b64decode("much"), "big", signed=True) / 1000, 20.0, 6),
    }
    silver = B.read_silver(spark, lake, "iot_telemetry")
    assert {r["id"]: r["load_date"] for r in silver.collect()} == {1: "20240101", 2: "20240101", 3: "20240102", 5: "20240101"}
    energy = B.read_gold(spark, lake, "fact_hourly_energy").groupBy("load_date").agg(F.sum("total_power_consumption")).collect()
    assert dict(map(tuple, energy)) == {"20240101": 1.5 + 7.0 + found[5]["power_consumption"], "20240102": -4.0}
    left = {r["offset"]: r["reason"] for r in B.read_quarantine(spark, lake, "iot_telemetry").collect()}
    assert left == {5: "bad_value", 7: "bad_value", 9: "malformed"}
    assert repair_readings(spark, lake).isEmpty()
    assert B.read_silver(spark, lake, "iot_telemetry").count() == 4


def test_nothing_to_repair(spark, scratch):
    write_topic(spark, scratch, "iot_telemetry", [])
    assert repair_encoded_readings(spark, scratch, os.path.join(scratch, "lake")).isEmpty()
