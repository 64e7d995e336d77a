"""Measures that a source sent as encoded decimals, and their plain numbers.

Some database connectors send a decimal as base64 text: the bytes of a signed big-endian
integer, the number without its decimal point.  How many decimals it has is known from the
source's column alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.parsing import to_double

# Decimals of the source's measure columns.
DECIMALS = {"temperature": 2, "humidity": 2, "pressure": 2, "vibration": 3, "power_consumption": 3}
BASE64 = r"^[A-Za-z0-9+/]+={0,2}\z"
HEX, COMPLEMENT = "0123456789ABCDEF", "FEDCBA9876543210"
EXACT_DIGITS = 30  # hexadecimal digits that fit a decimal


def is_encoded(text: str) -> Column:
    """Whether a column's text is no number, but padded base64 of at least one byte."""
    # The length rules out most texts, so it comes first.
    return F.coalesce((F.length(text) % 4 == 0) & F.col(text).rlike(BASE64) & to_double(text).isNull(), F.lit(False))


def plain_number(text: str, decimals: int) -> Column:
    """The number text of an encoded decimal.

    It is exact up to 15 bytes.  A longer one keeps its first 15 bytes, more than a double
    holds, and is ``Infinity`` if it is too large for one.
    """
    digits = F.hex(F.unbase64(F.col(text)))
    negative = F.substring(digits, 1, 1) >= "8"
    size = F.regexp_replace(F.when(negative, F.translate(digits, HEX, COMPLEMENT)).otherwise(digits), "^0+", "")
    first, half = F.lpad(F.substring(size, 1, EXACT_DIGITS), EXACT_DIGITS, "0"), EXACT_DIGITS // 2
    high, low = (F.conv(F.substring(first, at, half), 16, 10).cast("decimal(19,0)") for at in (1, 1 + half))
    # A negative number is the complement of its digits, less one.
    whole = high * F.lit(2 ** (4 * half)).cast("decimal(19,0)") + low + negative.cast("int")
    number = F.concat(F.when(negative, "-").otherwise(""), whole.cast("decimal(38,0)").cast("string"), F.lit(f"E-{decimals}"))
    more = F.length(size) - EXACT_DIGITS
    return F.when(more <= 0, number).otherwise((number.cast("double") * F.pow(F.lit(2.0), 4 * more)).cast("string"))


def with_plain_measures(decoded: DataFrame) -> DataFrame:
    """The decoded messages that hold an encoded measure, with the plain numbers in place of encoded ones."""
    encoded = {name: is_encoded(name) for name in DECIMALS}
    found = decoded.where(reduce(Column.__or__, encoded.values()))
    return found.withColumns({name: F.when(encoded[name], plain_number(name, n)).otherwise(F.col(name)) for name, n in DECIMALS.items()})
