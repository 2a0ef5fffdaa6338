"""Position spread: JVM and convex-hull paths both equal brute force."""

import datetime as dt
import math
import random

import pytest

from nearfield.operators.conflicts import position_conflicts
from nearfield.sources.tables import GEO_SCHEMA


def _rows():
    # made-up customers: one with hundreds of positions, some small, one repeated
    rnd = random.Random(5)
    rows = []
    base = dt.datetime(2025, 3, 4, 2, 0, 0)
    for i in range(300):
        rows.append(("BIG", "N", 350000 + rnd.randint(0, 4000) / 4, 6300000 + rnd.randint(0, 4000) / 4))
    for c in range(20):
        for i in range(rnd.randint(1, 6)):
            rows.append((f"C{c:02d}", "S", 360000 + rnd.randint(0, 400) / 4, 6300000 + rnd.randint(0, 400) / 4))
    rows += [("REP", "S", 370000.0, 6300000.0)] * 3 + [("REP", "S", 370003.0, 6300004.0)]
    rows.append((None, "S", 370000.0, 6300000.0))
    rows.append(("BAD", "S", 99.0, 6300000.0))
    days = [dt.date(2025, 3, 3) + dt.timedelta(days=k % 3) for k in range(len(rows))]
    return [(i, c, x, y, d, base + dt.timedelta(days=k % 3), 1) for k, ((i, c, x, y), d) in enumerate(zip(rows, days))]


def _brute(rows):
    pos, per_day = {}, {}
    for i, _c, x, y, d, _t, _f in rows:
        if i is None or not (100000 <= x <= 900000 and 4500000 <= y <= 9500000):
            continue
        pos.setdefault(i, []).append((x, y))
        per_day.setdefault((i, d), set()).add((x, y))
    out = {}
    for i, pts in pos.items():
        distinct = sorted(set(pts))
        if len(distinct) < 2:
            continue
        spread = max(math.dist(a, b) for a in distinct for b in distinct)
        same = any(len(v) > 1 for (j, _), v in per_day.items() if j == i)
        out[i] = (len(pts), len(distinct), round(spread, 9), same)
    return out


@pytest.mark.parametrize("small_points,bucket_points", [(64, 256), (2, 16), (2, 1000)])
def test_spread_matches_brute_force(spark, small_points, bucket_points):
    rows = _rows()
    df = spark.createDataFrame(rows, GEO_SCHEMA)
    got = {
        r.ID: (r.valid_rows, r.positions, round(r.max_spread_m, 9), r.same_day)
        for r in position_conflicts(df, bucket_points=bucket_points, small_points=small_points).collect()
    }
    assert got == _brute(rows)
