"""Order-independent sums and means of fixed-scale measures.

The source stores measures as NUMERIC with two or three decimals.  Summing
them as doubles makes totals depend on the order rows reach an aggregate,
which differs between runs, partitionings and batch versus streaming.  These
aggregates sum the measures as whole decimals of millionths instead, which
is exact, and convert to double once at the end, so every plan gives the
same, correctly rounded result.  They are ordinary declarative aggregates with
map-side partial aggregation, so a hot group is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 1_000_000
LARGE = 1e21


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled(c: str | Column) -> Column:
    """The value in millionths as a whole decimal; 0 for values from LARGE on, which :func:`large` has."""
    return F.when(F.abs(_col(c)) < LARGE, F.rint(_col(c) * F.lit(SCALE))).when(_col(c).isNotNull(), 0.0).cast("decimal(28,0)")


def large(c: str | Column) -> Column:
    """Values from LARGE on as they are, 0 for all others; a double has no decimals left there."""
    return F.when(F.abs(_col(c)) >= LARGE, _col(c)).otherwise(0.0)


def exact_sum(c: str | Column) -> Column:
    """Sum of values with at most six decimals, as double, in whatever order they come."""
    return F.sum(scaled(c)).cast("double") / F.lit(float(SCALE)) + F.sum(large(c))


def exact_mean(c: str | Column) -> Column:
    """Arithmetic mean of values with at most six decimals, as double."""
    return (F.sum(scaled(c)).cast("double") + F.sum(large(c)) * F.lit(float(SCALE))) / (F.count(_col(c)) * F.lit(float(SCALE)))
