"""Decoding, classifying and typing change messages.

``decode`` is the one place where message JSON is parsed: a single
``from_json`` over the whole envelope yields the operation, the declared
after-image fields as text and the id of a delete's before-image.  Everything
downstream works on these columns.  The parse is kept behind a generator so
that it runs exactly once per message (see :func:`parse_once`); the price is
that unused JSON fields are still parsed, which is cheap next to parsing the
envelope again for every filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.entities import Entity
from gridlake.functions import parsing

OPS = ("r", "c", "u", "d")
IMAGE_OPS = ("r", "c", "u")
KIND_BY_OP = {"r": "snapshot", "c": "insert", "u": "update", "d": "delete"}

# A number of a JSON text, behind anything but numbers since the one before; strings are passed over whole.
# Java reads plain lists of characters and greedy repeats several times faster than ``\d`` and possessive ones.
# What follows each repeat can't begin with its characters, so none of them is tried again.
NUMBER = (
    r'\G([^"0123456789-]*(?:"[^"\\]*(?:\\.[^"\\]*)*+"[^"0123456789-]*)*+)'
    r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?+(?:[eE][+-]?[0-9]+)?+)(?=[\s,}\]])'
)
END = "end of message"
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

MESSAGE_META = ["partition", "offset", "broker_time"]


def envelope_schema(ent: Entity) -> T.StructType:
    after = T.StructType([T.StructField(name, T.StringType()) for name in ent.field_names])
    return T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("after", after),
        T.StructField("before", T.StructType([T.StructField("id", T.StringType())])),
    ])


def parse_strictly(text: Column, schema: T.StructType) -> Column:
    """A JSON object followed by an end mark, as an array; see :func:`envelope_in`.

    The parser stops behind the first value of a text.  As part of a longer text, an object
    with anything behind it leaves the end mark out of place.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"op":"{END}"}}]')), T.ArrayType(schema), STRICT)


def envelope_in(parsed: Column) -> Column:
    """The object that was parsed strictly; NULL unless it is the whole text."""
    return F.when((F.size(parsed) == 2) & (parsed[1]["op"] == END), parsed[0])


def parse_once(parsed: Column) -> Column:
    """Evaluate an expensive parse exactly once per row.

    Filter push-down substitutes projected expressions into predicates, so a
    filter on anything derived from a parsed envelope would otherwise re-run
    ``from_json`` once per reference (dozens of times per message).  Emitting
    the parse through a one-element ``explode`` makes it generator output,
    which predicates cannot be pushed below; the cost is one array per row.
    """
    return F.explode(F.array(parsed))


def materialize(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` behind the same barrier as :func:`parse_once`.

    Later filters see plain columns instead of inlined expression trees, which
    keeps generated code small enough for the JVM to compile.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def decode(messages: DataFrame, ent: Entity) -> DataFrame:
    """One row per message: message columns, ``op`` and the declared fields as text.

    ``op`` is the envelope's operation when the value is a JSON object whose op
    is r, c, u or d, else NULL (tombstones and malformed values).  Fields are
    NULL for invalid messages and deletes; undeclared fields are dropped.  A
    JSON string gives its text unchanged, any other JSON value its JSON text;
    numbers are quoted before the parse, so 21.50 keeps its zero (and stays
    quoted inside a list or object).
    Besides the decoded columns the frame keeps ``key``, ``value`` and
    ``before_id`` (the before-image id of a delete) for later stages.
    """
    text = F.regexp_replace(F.col("value").cast("string"), NUMBER, '$1"$2"')
    listed = messages.select(
        "partition", "offset", "timestamp", "key", "value", parse_once(parse_strictly(text, envelope_schema(ent))).alias("_listed"),
    )
    parsed = listed.withColumn("_env", envelope_in(F.col("_listed")))
    op = F.col("_env.op")
    valid = op.isin(*OPS)
    has_image = valid & op.isin(*IMAGE_OPS)
    after = F.when(has_image, F.col("_env.after"))
    return parsed.select(*[
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key"),
        F.col("value"),
        F.when(valid, op).alias("op"),
        F.when(valid & (op == "d"), F.col("_env.before.id")).alias("before_id"),
        *[after[name].alias(name) for name in ent.field_names],
    ])


def decoded_columns(ent: Entity) -> list[str]:
    return MESSAGE_META + ["op"] + ent.field_names


def key_id(key: str | Column = "key") -> Column:
    """The integer id in a message key ``{"id": N}``; NULL when it does not parse."""
    k = F.col(key) if isinstance(key, str) else key
    text = F.get_json_object(k.cast("string"), "$.id")
    return parsing.to_bigint(text)


def classify(messages: DataFrame, ent: Entity) -> DataFrame:
    """Label each message snapshot, insert, update, delete, tombstone or malformed,
    and mark redeliveries.

    A message is redelivered when an earlier message of the topic (smaller
    broker time, partition, offset) has a byte-equal key and value.  The
    first copy of each (key, value) is found by a grouped ``min`` with map-side
    partial aggregation, so a value re-sent millions of times is combined
    before the shuffle.  Messages are then marked by joining the first copies
    back on (partition, offset), which is unique per message, so the join has
    no hot key either.  Values are compared by their SHA-256 digest (with the
    exact key), so the shuffles carry 32 bytes per message instead of the message.
    """
    only_op = T.StructType([T.StructField("op", T.StringType())])
    messages = messages.select("*", parse_once(parse_strictly(F.col("value").cast("string"), only_op)).alias("_listed"))
    op = envelope_in(F.col("_listed"))["op"]
    kind = F.when(F.col("value").isNull(), "tombstone").when(~op.isin(*OPS) | op.isNull(), "malformed")
    for code, label in KIND_BY_OP.items():
        kind = kind.when(op == code, label)
    labelled = messages.select(
        F.lit(ent.name).alias("entity"),
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        key_id("key").alias("key_id"),
        kind.alias("kind"),
        "key",
        F.sha2(F.col("value"), 256).alias("digest"),
    )
    firsts = (
        labelled.where(F.col("digest").isNotNull())
        .groupBy("key", "digest")
        .agg(F.min(F.struct("broker_time", "partition", "offset")).alias("first"))
        .select(F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
                F.lit(True).alias("_first"))
    )
    joined = labelled.join(firsts, ["partition", "offset"], "left")
    return joined.select(
        "entity", "partition", "offset", "key_id", "kind",
        (F.col("digest").isNotNull() & F.col("_first").isNull()).alias("redelivered"),
        "broker_time",
    )


def type_images(decoded: DataFrame, ent: Entity) -> DataFrame:
    """Typed images of r, c and u messages; unreadable values become NULL.

    Keeps the message columns and, for each declared field, the decoded text
    as ``_text_<field>`` so the quality gate can tell unreadable from missing.
    """
    images = decoded.where(F.col("op").isin(*IMAGE_OPS))
    return images.select(
        *MESSAGE_META,
        "key",
        "value",
        "op",
        *[parsing.typed(kind, name).alias(name) for name, kind in ent.fields],
        *[F.col(name).alias(f"_text_{name}") for name in ent.field_names],
    )


def typed_columns(ent: Entity) -> list[str]:
    return ["partition", "offset", "op"] + ent.field_names
