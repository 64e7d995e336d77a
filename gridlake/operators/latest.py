"""Latest version per key, and keyed upserts built on it.

The latest version of a key is found with a grouped ``max`` over a struct whose
leading fields are the ordering columns.  Unlike a ``row_number`` window this
is an aggregate with a map-side partial step: a key with millions of versions
is reduced inside each input partition before anything is shuffled, so no
single task ever holds a hot key's history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Message order: broker time, then partition and offset, which are unique per topic.
MESSAGE_ORDER = ["broker_time", "partition", "offset"]


def keys_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.lit(True))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """For each non-NULL key, the row with the greatest ``order`` tuple.

    ``order`` must identify a row within its key (message order does).  Returns
    ``columns`` of the winning row, in that order.
    """
    ordering = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    payload = [c for c in columns if c not in keys]
    packed = F.struct(*ordering, *[F.col(c).alias(f"_v{i}") for i, c in enumerate(payload)])
    best = df.where(keys_present(keys)).groupBy(*keys).agg(F.max(packed).alias("_best"))
    exprs = {k: F.col(k) for k in keys}
    exprs.update({c: F.col("_best")[f"_v{i}"].alias(c) for i, c in enumerate(payload)})
    return best.select(*[exprs[c] for c in columns])


def keyed_upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: list[str],
    order: list[str] | None = None,
) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``: matches are replaced, the rest
    inserted, nothing deleted.  Keys compare with ``=``, so NULL keys never match.

    Without ``order`` the source is reduced to one arbitrary row per key and
    always wins.  With ``order`` the source is reduced to its latest row per key
    and replaces a target row only when it is newer, so replaying an old batch
    cannot undo a newer value and applying the same source twice changes
    nothing.  A missing target (``None``) creates the table.
    """
    columns = source.columns
    if order is None:
        src = source.dropDuplicates(keys)
        if target is None:
            return src
        matched = src.select(*keys).where(keys_present(keys))
        return target.join(matched, keys, "left_anti").select(*columns).unionByName(src.select(*columns))
    rows = source if target is None else target.select(*columns).unionByName(source.select(*columns))
    keyed = latest_per_key(rows, keys, order, columns)
    unkeyed = rows.where(~keys_present(keys)).dropDuplicates()
    return keyed.unionByName(unkeyed)
