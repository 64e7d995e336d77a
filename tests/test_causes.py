"""Root causes of faults against a walk up the hierarchy, on random networks with cycles."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gridlake.operators.causes import fault_root_causes

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize(("seed", "window"), [(1, 60), (2, 7), (3, 0)])
def test_causes_match_a_walk_up_the_hierarchy(spark, seed, window):
    pick = random.Random(seed)
    parent = {f"A{i}": pick.choice([None, "gone", *(f"A{j}" for j in range(max(0, i - 3), min(25, i + 2)))]) for i in range(25)}
    faults = [(i, f"A{pick.randrange(27)}", START + dt.timedelta(seconds=pick.randrange(300))) for i in range(120)]
    expected = set()
    for number, asset, at in faults:
        above, hops, seen, root = parent.get(asset), 1, {asset}, None
        while above in parent and above not in seen:
            causes = [t for _, a, t in faults if a == above and at - dt.timedelta(seconds=window) <= t <= at]
            root = (above, hops, min(causes)) if causes else root
            seen.add(above)
            above, hops = parent[above], hops + 1
        if root:
            expected.add((number, asset, at, *root))
    assets = spark.createDataFrame(list(parent.items()), "asset_id string, parent_asset_id string")
    events = spark.createDataFrame([(*f, "Fault") for f in faults] + [(999, "A0", START, "Alarm")], "id long, asset_id string, timestamp timestamp, event_type string")
    assert {tuple(r) for r in fault_root_causes(assets, events, window).collect()} == expected
