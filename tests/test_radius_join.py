"""The grid radius join equals a brute-force distance test for any input."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nearfield.operators.spatial import radius_join
from tests.fixtures import POINT_SCHEMA

coord = st.one_of(
    st.integers(min_value=-400, max_value=400).map(lambda v: v * 0.25),
    st.sampled_from([0.0, 50.0, -50.0, 100.0, 49.75, 50.25]),
)
points = st.lists(st.tuples(coord, coord), min_size=0, max_size=60)


def _df(spark, pts, prefix="p"):
    rows = [(f"{prefix}{i:03d}", "c", x, y, [1]) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, POINT_SCHEMA)


def _brute(pts, r, metric, prefix="p"):
    out = {}
    for i, (x1, y1) in enumerate(pts):
        for j, (x2, y2) in enumerate(pts):
            if i < j:
                dx, dy = x1 - x2, y1 - y2
                d = math.sqrt(dx * dx + dy * dy) if metric == "euclidean" else abs(dx) + abs(dy)
                ok = dx * dx + dy * dy <= r * r if metric == "euclidean" else d <= r
                if ok:
                    out[(f"{prefix}{i:03d}", f"{prefix}{j:03d}")] = round(d, 9)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(pts=points, radius=st.sampled_from([50.0, 10.0, 35.5]), metric=st.sampled_from(["euclidean", "manhattan"]),
       cell_load=st.sampled_from([1, 3, 2048]))
def test_self_join_equals_brute_force(spark, pts, radius, metric, cell_load):
    got = radius_join(_df(spark, pts), radius=radius, metric=metric, cell_load=cell_load)
    res = {(r.id_a, r.id_b): round(r.distance, 9) for r in got.collect()}
    assert len(res) == got.count()
    assert res == _brute(pts, radius, metric)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=points, right=points, cell_load=st.sampled_from([1, 2048]), probe=st.sampled_from(["left", "right"]))
def test_two_table_join_equals_brute_force(spark, left, right, cell_load, probe):
    got = radius_join(
        _df(spark, left, "l"), _df(spark, right, "r"), radius=50.0, right_carry=(), cell_load=cell_load,
        probe=probe,
    )
    assert got.columns[:4] == ["id_a", "x_a", "y_a", "id_b"]
    res = sorted((r.id_a, r.id_b, round(r.distance, 9)) for r in got.collect())
    want = sorted(
        (f"l{i:03d}", f"r{j:03d}", round(math.hypot(x1 - x2, y1 - y2), 9))
        for i, (x1, y1) in enumerate(left)
        for j, (x2, y2) in enumerate(right)
        if (x1 - x2) ** 2 + (y1 - y2) ** 2 <= 2500
    )
    assert res == want


def test_dense_cell_is_split(spark):
    """Thousands of points in one cell: the split plan gives the exact pair count."""
    n = 1200
    pts = [(350000.0 + (i % 40) * 0.5, 6300000.0 + (i // 40) * 0.5) for i in range(n)]
    df = _df(spark, pts)
    got = radius_join(df, radius=50.0, cell_load=100).count()
    assert got == n * (n - 1) // 2
