"""Values that no sound source sends: they are decoded as written and stop no job.  All are made up for the tests."""

from __future__ import annotations

import os

import pytest

from gridlake import entities as E
from gridlake.jobs import batch
from gridlake.operators import changes, quality
from gridlake.sources.topics import read_topic
from tests.topics import msg, write_topic

VALUES = [
    ('{"op":"c","after":{"id":1,"power_consumption":21.50,"temperature":1E3,"uuid":"a 1.50, -2"}}', ("c", "1", "21.50", "1E3", "a 1.50, -2")),
    (' {"op":"u","after":{"id": 5 ,"uuid":"q\\"7, 8"}} ', ("u", "5", None, None, 'q"7, 8')),
    ('{"op":"c","after":{"id":1}} x', None),
    ('{"op":"c","after":{"id":1}},{}', None),
    ('{"op":"c","after":{"id":1}}] }', None),
    ("{'op':'c','after':{'id':1}}", None),
    ('{"op":"c","after":{"id":1},"before":{"id":', None),
    ('{"op":"c","after":{"id":01}}', None),
    ('{"op":"c","after":{"id":NaN}}', None),
    ('[{"op":"c"}]', None),
    ("5", None),
    ("", None),
]


@pytest.fixture
def odd_topic(spark, scratch):
    write_topic(spark, scratch, "iot_telemetry", [msg(i, None, key_id=1, raw=text) for i, (text, _) in enumerate(VALUES)])
    return read_topic(spark, scratch, "iot_telemetry")


def test_only_whole_json_objects_are_decoded_and_numbers_keep_their_text(odd_topic):
    found = changes.decode(odd_topic, E.TELEMETRY).orderBy("offset").select("op", "id", "power_consumption", "temperature", "uuid")
    assert [tuple(r) for r in found.collect()] == [fields or (None,) * 5 for _, fields in VALUES]
    kinds = changes.classify(odd_topic, E.TELEMETRY).orderBy("offset").select("kind").collect()
    assert [r["kind"] == "malformed" for r in kinds] == [fields is None for _, fields in VALUES]


def test_rejects_are_those_of_the_gate(spark):
    """Each odd value is made up; a text with a line break must not pass for two columns."""
    good = {name: "x" for name in E.TELEMETRY.field_names} | {name: "20.5" for name in E.TELEMETRY.measures}
    good |= {"id": "1", "timestamp": "2025-01-06T00:06:54Z", "ingested_at": "2025-01-31T00:06:55+01:00"}
    changed = [{}, {"ingested_at": "2025-01-06T00:06:54Z"}, {"temperature": "20\n30", "humidity": None}, {"temperature": "20.5\n"}, {"id": "1.0"}]
    changed += [{"temperature": t} for t in ("NaN", "1e999", "1e3", "", "B9A=", None)] + [{"uuid": None}, {"timestamp": "2025-02-30T00:00:00Z"}]
    rows = [(0, i, None, b"k", b"v", op, None, *(good | c).values()) for i, (op, c) in enumerate([("c", c) for c in changed] + [("d", {}), (None, {})])]
    decoded = spark.createDataFrame(rows, batch.bronze_schema(E.TELEMETRY))
    expected = quality.gate(decoded, E.TELEMETRY).where("reason IS NOT NULL").select("offset", "reason").collect()
    found = quality.rejected(decoded, E.TELEMETRY).select("offset", "reason").collect()
    assert sorted(found) == sorted(expected) and len(found) == 12
    assert decoded.where(quality.surely_clean(E.TELEMETRY)).select("offset").collect() == [(1,)]
