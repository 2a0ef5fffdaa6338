"""The proximity core on a hand-checkable example, and its laws."""

import math
import random

import pytest
from pyspark.sql import functions as F

from nearfield.operators import cleaning, clusters, features
from tests.fixtures import geo_df, labels_df


def _core(spark):
    clean = cleaning.clean_geo(geo_df(spark))
    sets = cleaning.label_sets(labels_df(spark))
    points = features.labelled_points(clean, sets)
    return clean, sets, points, features.radius_pairs(points)


def test_clean_and_label_counts(spark):
    clean, sets, points, _ = _core(spark)
    assert clean.count() == 9
    assert sorted(r.ID for r in points.collect()) == list("ABCDEFIJ")
    e = {r.ID: (r.east, r.north) for r in clean.collect()}
    assert e["E"] == (349999.0, 6299999.0)
    assert {r.ID: r.events for r in sets.collect()}["B"] == [2]


def test_pairs_match_hand_computed(spark):
    *_, pairs = _core(spark)
    got = {(r.customer_id, r.nearby_customer_id): round(r.distance_m, 2) for r in pairs.collect()}
    assert got == {
        ("A", "B"): 50.0,
        ("A", "D"): 0.0,
        ("A", "E"): 1.41,
        ("B", "C"): 31.7,
        ("B", "D"): 50.0,
        ("D", "E"): 1.41,
        ("I", "J"): 5.0,
    }


def test_one_sided_summary(spark):
    *_, pairs = _core(spark)
    s = features.neighbor_summary(pairs, "2025-03-30")
    got = {
        (r.customer_id, r.event_type): (r.nearby_count, r.avg_distance_m, r.min_distance_m)
        for r in s.collect()
    }
    assert got == {
        ("A", 1): (3, 17.14, 0.0),
        ("A", 2): (3, 17.14, 0.0),
        ("B", 2): (2, 40.85, 31.7),
        ("D", 1): (1, 1.41, 1.41),
        ("I", 2): (1, 5.0, 5.0),
    }
    assert {str(r.week_start) for r in s.collect()} == {"2025-03-24"}


def test_symmetric_counts_and_law(spark):
    *_, pairs = _core(spark)
    s = features.neighbor_summary_symmetric(pairs)
    per = {r.customer_id: r.nearby_count for r in s.collect()}
    assert per == {"A": 3, "B": 3, "C": 1, "D": 3, "E": 2, "I": 1, "J": 1}
    assert sum(per.values()) == 2 * pairs.count()


def test_cleaning_is_idempotent(spark):
    clean = cleaning.clean_geo(geo_df(spark))
    again = cleaning.clean_geo(
        clean.select(
            "ID",
            "comuna",
            F.col("east").alias("latitud"),
            F.col("north").alias("longitud"),
            F.lit("2025-03-03").cast("date").alias("load_date"),
            F.lit("2025-03-04 00:00:00").cast("timestamp").alias("landed_at"),
        )
    )
    assert sorted(clean.collect()) == sorted(again.collect())


def test_nearest_and_top3(spark):
    *_, pairs = _core(spark)
    near = {r.customer_id: (r.nearest_id, r.neighbours) for r in features.nearest_labelled_neighbor(pairs).collect()}
    assert near["A"] == ("D", 3)
    assert near["B"] == ("C", 3)
    top = features.top_neighbors(pairs, 3).where(F.col("customer_id") == "A").orderBy("rank").collect()
    assert [r.neighbour_id for r in top] == ["D", "E", "B"]
    assert math.isclose(top[1].distance_m, math.sqrt(2))


@pytest.mark.parametrize("summary", [lambda p: features.neighbor_summary(p, "2025-03-30"), features.neighbor_summary_symmetric])
def test_summaries_do_not_sort_the_pairs(spark, summary):
    pairs = spark.createDataFrame([], "customer_id string, comuna string, customer_events array<int>, nearby_customer_id string, nearby_comuna string, nearby_events array<int>, distance_m double")
    plan = summary(pairs.repartition(2))._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("k", [1, 3])
def test_close_pairs_hold_the_nearest_neighbours_and_few_others(spark, k):
    rng = random.Random(k)
    rows = [(f"c{i:03}", "x", 10.0 * rng.randrange(4), rng.random() * 30, [1]) for i in range(200)] + [("far", "x", 900.0, 0.0, [2]), ("near", "x", 910.0, 0.0, [2])]
    points = spark.createDataFrame(rows, "ID string, comuna string, east double, north double, events array<int>")
    pairs = features.radius_pairs(points)
    close, counts = features.close_pairs(points, k)
    assert sorted(features.top_neighbors(close, k).collect()) == sorted(features.top_neighbors(pairs, k).collect())
    expected = {(r.customer_id, r.neighbours) for r in features.nearest_labelled_neighbor(pairs).collect()}
    assert {tuple(r) for r in counts.collect()} == expected
    assert close.count() < pairs.count() / 5


def test_point_clusters_equal_those_of_the_pairs(spark):
    rng = random.Random(5)
    rows = [(f"c{i:03}", None, rng.random() * 900, rng.random() * 900, [1]) for i in range(150)] + [(f"d{i}", None, 5000.0 + i, 0.0, [1]) for i in range(9)]
    points = spark.createDataFrame(rows, "ID string, comuna string, east double, north double, events array<int>")
    expected = clusters.proximity_clusters(features.radius_pairs(points)).collect()
    assert sorted(clusters.point_clusters(points).collect()) == sorted(expected)
