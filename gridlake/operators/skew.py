"""Salted joins for keys that may hold a large share of all rows.

One asset can carry a third of all readings.  A plain sort-merge join on
``asset_id`` sends all of that asset's rows to one task.  A salted join gives
every row of the large side a bucket derived from a hash of its own identity
(deterministic, so retried tasks see the same rows) and replicates each row of
the small, per-key side once per bucket, so a hot key is spread over
``buckets`` tasks.  The small side grows by ``buckets`` times, which is why
this is used only where it holds one row per key (per-asset statistics,
dimensions, violation lists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32


def salted_join(
    large: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
    salt_by: list[str] | None = None, buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Join ``large`` to the per-key table ``small`` on ``keys`` with the hot keys spread out.

    ``salt_by`` names columns that identify a row of ``large`` (its id);
    ``how`` is ``inner`` or ``left`` (rows of ``large`` are kept).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted joins keep the large side: use inner or left")
    ident = [F.col(c) for c in (salt_by or large.columns)]
    salted = large.withColumn("_salt", F.pmod(F.xxhash64(*ident), F.lit(buckets)))
    spread = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(spread, keys + ["_salt"], how).drop("_salt")
