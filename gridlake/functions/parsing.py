"""Column expressions that read change-message text into typed values.

All rules are strict and never raise: text that does not follow the rule
becomes NULL, so one bad value can never fail a job (Spark's ANSI casts would).
Every expression is a built-in Catalyst expression and stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake import entities as E

# Integer text: optional sign and digits only.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# ISO-8601 date-time: date, 'T' (or a blank), time with optional fraction, optional zone.
ISO_DATE_TIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?\z"
)
# Its usual form, which Spark reads as it is.
USUAL_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
HAS_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
# Decimal or scientific number text, and the spellings of NaN and infinity.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_NUMBER_TEXT = r"^([+-]?(?i:inf|infinity)|(?i:nan))\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
EPOCH_DAY_TEXT = r"^-?[0-9]+\z"
# A time without seconds before a zone, which needs them to be read.
NO_SECONDS = r"([T ][0-9]{2}:[0-9]{2})(?=[Zz+-])"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_bigint(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def to_int(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def to_double(c: str | Column) -> Column:
    c = _col(c)
    return F.when(c.rlike(NUMERIC_TEXT) | c.rlike(SPECIAL_NUMBER_TEXT), c.try_cast("double"))


def to_utc_timestamp(c: str | Column) -> Column:
    """ISO-8601 date-time text to an instant, converted to UTC when it names a
    zone and read as UTC when it does not, whatever the session time zone."""
    c = _col(c)
    zoned = F.when(c.rlike(HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_DATE_TIME), F.try_to_timestamp(F.upper(F.regexp_replace(zoned, NO_SECONDS, "$1:00"))))


def to_date_any(c: str | Column) -> Column:
    """A date sent either as an epoch-day integer or as yyyy-MM-dd text."""
    c = _col(c)
    return (
        F.when(c.rlike(EPOCH_DAY_TEXT), F.date_from_unix_date(c.try_cast("int")))
        .when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    )


def sql_literal(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def typed_sql(kind: str, name: str) -> str:
    """The typing rule of a field kind as SQL text over column ``name``.

    Same rules as the Column builders above; one SQL expression per column
    keeps building wide projections cheap.
    """
    c = sql_name(name)
    if kind == E.TEXT:
        return c
    if kind in (E.BIGINT, E.INT):
        target = "BIGINT" if kind == E.BIGINT else "INT"
        return f"CASE WHEN {c} RLIKE {sql_literal(INTEGER_TEXT)} THEN try_cast({c} AS {target}) END"
    if kind == E.DOUBLE:
        return f"CASE WHEN {c} RLIKE {sql_literal(f'{NUMERIC_TEXT}|{SPECIAL_NUMBER_TEXT}')} THEN try_cast({c} AS DOUBLE) END"
    if kind == E.TIMESTAMP:
        zoned = f"CASE WHEN {c} RLIKE {sql_literal(HAS_ZONE)} THEN {c} ELSE concat({c}, 'Z') END"
        full = f"upper(regexp_replace({zoned}, {sql_literal(NO_SECONDS)}, '$1:00'))"
        usual = f"{c} RLIKE {sql_literal(USUAL_DATE_TIME)}"
        return f"try_to_timestamp(CASE WHEN {usual} THEN {c} WHEN {c} RLIKE {sql_literal(ISO_DATE_TIME)} THEN {full} END)"
    if kind == E.DATE:
        return (f"CASE WHEN {c} RLIKE {sql_literal(EPOCH_DAY_TEXT)} THEN date_from_unix_date(try_cast({c} AS INT)) "
                f"WHEN {c} RLIKE {sql_literal(ISO_DATE)} THEN try_to_date({c}, 'yyyy-MM-dd') END")
    raise ValueError(f"unknown field kind {kind!r}")


_TYPERS = {
    E.TEXT: lambda c: _col(c),
    E.BIGINT: to_bigint,
    E.INT: to_int,
    E.DOUBLE: to_double,
    E.TIMESTAMP: to_utc_timestamp,
    E.DATE: to_date_any,
}


def typed(kind: str, c: str | Column) -> Column:
    """Type decoded text by a field kind from the entity specs."""
    if isinstance(c, str):
        return F.expr(typed_sql(kind, c))
    return _TYPERS[kind](c)


def is_finite(c: str | Column) -> Column:
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
