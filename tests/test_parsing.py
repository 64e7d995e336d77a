"""Typing rules: strict, never failing, the same whether built as Columns or as SQL text."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlake import entities as E
from gridlake.functions import parsing

# Odd texts made up for the test: blanks, Java-only number spellings, base64, zones, junk.
TEXTS = [
    "12", "-7", "+3", " 12", "12.0", "1e3", "1.5d", "0x10", "1_0", "NaN", "nan", "Infinity", "-inf", "B9A=", "",
    "2025-01-01T10:00:00Z", "2025-01-01T10:00:00", "2025-01-01T10:00:00+02:00", "2025-01-01 10:00:00",
    "2025-01-01T10:00:00.123456Z", "2025-01-01", "2025-02-30", "17600", "-1", "junk", "it's", "back\\slash", None,
]


@pytest.mark.parametrize("kind", [E.BIGINT, E.INT, E.DOUBLE, E.TIMESTAMP, E.DATE])
def test_sql_and_column_builders_agree(spark, kind):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    got = df.select(F.expr(parsing.typed_sql(kind, "s")).alias("a"), parsing._TYPERS[kind](F.col("s")).alias("b")).collect()
    for text, row in zip(TEXTS, got):
        a, b = row["a"], row["b"]
        assert (a == b) or (a != a and b != b), (kind, text, a, b)


def test_rules(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    rows = df.select(
        "s", parsing.typed(E.BIGINT, "s").alias("i"), parsing.typed(E.DOUBLE, "s").alias("d"),
        F.unix_seconds(parsing.typed(E.TIMESTAMP, "s")).alias("t"), parsing.typed(E.DATE, "s").alias("dt"),
    ).collect()
    by = {r["s"]: r for r in rows}
    assert by["12"]["i"] == 12 and by[" 12"]["i"] is None and by["12.0"]["i"] is None
    assert by["1e3"]["d"] == 1000.0 and by["1.5d"]["d"] is None and by["B9A="]["d"] is None and by[""]["d"] is None
    assert by["-inf"]["d"] == float("-inf") and by["NaN"]["d"] != by["NaN"]["d"]
    assert by["2025-01-01T10:00:00Z"]["t"] == by["2025-01-01T10:00:00"]["t"] == 1735725600
    assert by["2025-01-01T10:00:00+02:00"]["t"] == 1735718400
    assert by["2025-01-01"]["t"] is None and by["junk"]["t"] is None
    assert by["17600"]["dt"] == dt.date(2018, 3, 10) and by["2025-01-01"]["dt"] == dt.date(2025, 1, 1)
    assert by["2025-02-30"]["dt"] is None and by["junk"]["dt"] is None


def test_numbers_are_quoted_wherever_strings_end(spark):
    from gridlake.operators.changes import NUMBER

    # Texts made up for this test, some of them no valid JSON.
    texts = {
        '{"a":1.50,"b" : -0.0 ,"c":[2,3E+4],"d":null}': '{"a":"1.50","b" : "-0.0" ,"c":["2","3E+4"],"d":null}',
        r'{"a":"x\\","b":1,"c":"\",2,","d":3}': r'{"a":"x\\","b":"1","c":"\",2,","d":"3"}',
        '{"a":":5,","5":"6","b":7}': '{"a":":5,","5":"6","b":"7"}',
        '{"a":01,"b":2}': '{"a":01,"b":2}',
        '{"a":1.,"b":2}': '{"a":1.,"b":2}',
        '{"a":1,"b":"2,3}': '{"a":"1","b":"2,3}',
        '{"a":' + "1" * 50_000 + 'x,"' + "b" * 50_000: None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", F.regexp_replace("text", NUMBER, '$1"$2"')).collect()
    assert dict(map(tuple, found)) == {t: quoted or t for t, quoted in texts.items()}
