"""Proximity features are exact; models score every customer they cover."""

import math

from pyspark.sql import functions as F

from nearfield.operators import cleaning, features, models
from tests.fixtures import geo_df, labels_df


def _features(spark):
    clean = cleaning.clean_geo(geo_df(spark))
    sets = cleaning.label_sets(labels_df(spark))
    return clean, sets, models.proximity_features(clean, sets)


def test_features_match_hand_count(spark):
    _, _, f = _features(spark)
    rows = {r.ID: r for r in f.collect()}
    g = rows["G"]  # unlabelled, 10 m east of A and D
    assert (g.near_type1, g.near_type2, g.near_labelled) == (2.0, 3.0, 4.0)
    want = (10 + math.hypot(20, 40) + 10 + math.hypot(11, 1)) / 4
    assert math.isclose(g.mean_distance, want)
    a = rows["A"]  # own labels never count
    assert (a.near_type1, a.near_type2, a.near_labelled) == (1.0, 2.0, 3.0)
    f_row = rows["F"]  # isolated: no neighbours, mean distance is the radius
    assert (f_row.near_labelled, f_row.mean_distance) == (0.0, 50.0)
    assert rows["I"].commune_customers == 0.0
    assert rows["A"].commune_customers == 4.0


def test_segments_and_propensity_cover_customers(spark):
    clean, sets, f = _features(spark)
    seg = models.customer_segments(f, k=2)
    assert seg.count() == clean.count()
    assert {r.segment for r in seg.collect()} <= {0, 1}
    prop = models.event_propensity(f, sets).collect()
    assert len(prop) == clean.count()
    labelled = features.labelled_points(clean, sets).count()
    assert sum(r.has_type1 is not None for r in prop) == sum(r.split != "unlabelled" for r in prop) == labelled
    assert all(0.0 <= r.score <= 1.0 for r in prop)
    assert {r.split for r in prop} <= {"train", "test", "unlabelled"}


def test_propensity_learns_a_planted_signal(spark):
    # made-up customers whose type 1 label follows their neighbour counts
    rows = [(f"c{i:04d}", float(i % 7), float((i * 3) % 5), 1.0, 25.0, 10.0) for i in range(600)]
    f = spark.createDataFrame(rows, "ID string, near_type1 double, near_type2 double, near_labelled double, mean_distance double, commune_customers double")
    sets = f.select("ID", F.when(F.col("near_type1") >= 3, F.array(F.lit(1))).otherwise(F.array(F.lit(2))).alias("events"))
    prop = models.event_propensity(f, sets).collect()
    assert prop[0].test_auc is not None and prop[0].test_auc > 0.9


def test_segment_profile_counts_every_customer_once(spark):
    clean, sets, f = _features(spark)
    segments = f.where("ID <> 'F'").select(F.col("ID").alias("customer_id"), F.when(F.col("ID") == "A", 1).otherwise(0).alias("segment"))
    rows = {r.segment: r for r in models.segment_profile(f, sets, segments).collect()}
    assert set(rows) == {"0", "1", None}
    assert sum(r.customers for r in rows.values()) == clean.count()
    assert (rows["1"].mean_neighbours, rows["1"].mean_commune_customers) == (3.0, 4.0)
    assert rows[None].mean_distance_m is None  # F has no neighbour
