"""Keep a table's further columns out of an operator's way."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame


def with_columns_apart(docs: DataFrame, used: Collection[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` to the documents and return their columns, whatever these are called.

    Columns that are not ``used`` have neutral names meanwhile, so that none can clash
    with one that ``work`` makes.  What ``work`` adds is left out.
    """
    apart = docs.toDF(*[name if name in used else f"_further_{i}" for i, name in enumerate(docs.columns)])
    return work(apart).select(*apart.columns).toDF(*docs.columns)
