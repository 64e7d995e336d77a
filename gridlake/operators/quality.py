"""The quality gate: exact de-duplication, typing checks, clean versions and quarantine.

A message yields a clean version when it carries an image (op r, c or u)
whose required columns are all present and readable, with finite measures.
Every other message goes to quarantine with its raw key and value and the
first reason that applies.  Rejects are selected with the negated gate
predicate rather than a set difference, so the split costs no extra shuffle;
clean and rejected messages partition the input exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake import entities as E
from gridlake.entities import Entity
from gridlake.functions import parsing
from gridlake.operators.changes import IMAGE_OPS, materialize

REASONS = ("tombstone", "malformed", "delete", "bad_value", "incomplete")


def bad_value_sql(ent: Entity, required: list[str]) -> str:
    """SQL: a required column whose text is present but types to NULL, NaN or infinity."""
    conds = []
    for name in required:
        col, text = parsing.sql_name(name), parsing.sql_name(f"_text_{name}")
        cond = f"({text} IS NOT NULL AND {col} IS NULL)"
        if ent.kind(name) == E.DOUBLE:
            cond = f"({cond} OR ({col} IS NOT NULL AND (isnan({col}) OR abs({col}) = double('Infinity'))))"
        conds.append(cond)
    return " OR ".join(conds) or "false"


def incomplete_sql(required: list[str]) -> str:
    """SQL: a required column is missing."""
    return " OR ".join(f"{parsing.sql_name('_text_' + name)} IS NULL" for name in required) or "false"


def reason_sql(ent: Entity, required: list[str]) -> str:
    return (
        "CASE WHEN value IS NULL THEN 'tombstone' WHEN op IS NULL THEN 'malformed' WHEN op = 'd' THEN 'delete' "
        f"WHEN {bad_value_sql(ent, required)} THEN 'bad_value' WHEN {incomplete_sql(required)} THEN 'incomplete' END"
    )


def gate(decoded: DataFrame, ent: Entity, required: list[str] | None = None) -> DataFrame:
    """Type every decoded message and tag it with a ``reason``, NULL when clean.

    Reasons, first that applies: tombstone (NULL value), malformed (not an
    envelope with op r, c, u or d), delete, bad_value (required text that types
    to NULL, NaN or infinity), incomplete (a required column is missing).
    """
    required = list(required if required is not None else ent.gate_columns)
    typed = materialize(decoded, [
        *[F.col(c) for c in ("partition", "offset", "broker_time", "key", "value", "op", "before_id")],
        *[parsing.typed(kind, name).alias(name) for name, kind in ent.fields],
        *[F.col(name).alias(f"_text_{name}") for name in ent.field_names],
    ])
    return typed.withColumn("reason", F.expr(reason_sql(ent, required)))


# Texts that surely type to a finite value.  Others may do so too; the gate decides.
SURE_TEXT = {
    E.BIGINT: r"[0-9]{1,18}",
    E.INT: r"[0-9]{1,9}",
    E.DOUBLE: r"-?[0-9]{1,9}(?:\.[0-9]{1,9})?",
    E.TIMESTAMP: r"[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z",
    E.DATE: r"[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}


def surely_clean(ent: Entity) -> Column:
    """Whether a decoded message is clean by the look of its texts, found with one pattern for all of them.

    The texts are compared as lines.  As many as there are columns have to match, so a text
    that holds a line break can't stand for two.
    """
    typed = [name for name in ent.gate_columns if ent.kind(name) != E.TEXT]
    lines = F.concat_ws("\n", *typed).rlike("^" + r"\n".join(SURE_TEXT[ent.kind(name)] for name in typed) + r"\z")
    present = [F.col(name).isNotNull() for name in ent.gate_columns]
    return F.coalesce(reduce(Column.__and__, [F.col("op").isin(*IMAGE_OPS), *present, lines]), F.lit(False))


def rejected(decoded: DataFrame, ent: Entity) -> DataFrame:
    """The messages that the gate rejects, with their ``reason``; values are typed only where that is in doubt."""
    return gate(decoded.where(~surely_clean(ent)), ent).where(F.col("reason").isNotNull())


def distinct_tuples(df: DataFrame, columns: list[str]) -> DataFrame:
    """Exact de-duplication over ``columns`` (NULL equals NULL), partially
    aggregated before the shuffle so a heavily copied tuple is combined early."""
    return df.select(*columns).dropDuplicates()
