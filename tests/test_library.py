"""Generic cleaning and profiling helpers, SQL views, and plan shapes."""

import tempfile

from pyspark.sql import functions as F

from nearfield.operators import cleaning, features, profiling, regions
from nearfield.operators.spatial import radius_join
from nearfield.sources import history
from nearfield.sources.views import register_views
from tests.conftest import data_dir
from tests.fixtures import geo_df, labels_df


def test_dedup_first_keeps_ordered_survivor(spark):
    df = spark.createDataFrame(
        [("k", 3, "c"), ("k", 1, "b"), ("k", 1, "a"), ("j", None, "z"), ("j", 5, "y")],
        "key string, n int, v string",
    )
    got = {r.key: (r.n, r.v) for r in cleaning.dedup_first(df, ["key"], ["n"]).collect()}
    assert got == {"k": (1, "a"), "j": (5, "y")}


def test_clean_table_dispatch(spark):
    assert cleaning.clean_table(geo_df(spark), "geo").count() == 9
    assert cleaning.clean_table(labels_df(spark), "labels").count() == 10  # A-F, H, I, J, Z
    other = spark.createDataFrame([("a", 1), ("a", 2), (None, 3)], "ID string, x int")
    assert cleaning.clean_table(other, "other").collect()[0].x == 1


def test_table_profile_single_row(spark):
    p = profiling.table_profile(geo_df(spark), "geo").collect()
    assert len(p) == 1
    row = p[0]
    assert row.total_rows == 13 and row.surplus_rows == 1
    assert row.null_ID == 1 and row.null_latitud == 1 and row.out_of_range == 1
    empty = profiling.table_profile(geo_df(spark).limit(0), "geo").collect()[0]
    assert empty.total_rows == 0 and empty.surplus_rows == 0 and empty.lat_min is None


def test_views_answer_sql(spark):
    root = str(data_dir() / "sf0.001")
    register_views(spark, root)
    n = spark.sql("SELECT count(*) FROM geo_data WHERE comuna IS NULL").collect()[0][0]
    assert n == spark.read.parquet(f"{root}/geo_records.parquet").where("comuna IS NULL").count()
    assert spark.sql("SELECT count(*) FROM bi_data").collect()[0][0] > 0


def test_located_events_multiply_repeats(spark):
    geo = geo_df(spark).unionByName(geo_df(spark))
    lab = labels_df(spark)
    rows = regions.located_events(lab, geo, 2).where(F.col("ID") == "B").count()
    assert rows == 4  # two geo copies times two type 2 labels


def test_radius_join_plan_has_no_cartesian_or_python(spark):
    pts = features.labelled_points(cleaning.clean_geo(geo_df(spark)), cleaning.label_sets(labels_df(spark)))
    plan = radius_join(pts, materialize=False)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_history_week_read_prunes_partitions(spark):
    out = tempfile.mkdtemp(prefix="nearfield-hist-")
    df = spark.createDataFrame([("a", 1)], "customer_id string, event_type int")
    for d in ("2025-02-17", "2025-02-23", "2025-02-24"):
        history.write_run(df, out, d)
    stored = history.read_history(spark, out)
    week = history.weekly_history_read(stored, "2025-W08")
    assert sorted(str(r.processing_date) for r in week.collect()) == ["2025-02-17", "2025-02-23"]
    plan = week._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(processing_date" in plan
    assert {r.iso_week for r in week.collect()} == {"2025-W08"}
    snap = history.snapshot_as_of(stored, "2025-02-22").collect()
    assert [str(r.processing_date) for r in snap] == ["2025-02-17"]


def test_results_do_not_depend_on_partitioning(spark):
    pts = features.labelled_points(cleaning.clean_geo(geo_df(spark)), cleaning.label_sets(labels_df(spark)))
    a = sorted(features.radius_pairs(pts).select("customer_id", "nearby_customer_id").collect())
    b = sorted(features.radius_pairs(pts.repartition(7)).select("customer_id", "nearby_customer_id").collect())
    assert a == b


def test_exact_quantiles_match_percentile(spark):
    import random

    rnd = random.Random(3)
    rows = [("big", float(rnd.randint(0, 50))) for _ in range(5000)]  # many ties
    rows += [("one", 7.0), ("two", 1.0), ("two", 4.0)]
    rows += [("wide", rnd.uniform(-1e6, 1e6)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q_0, r.q_1, r.q_2) for r in regions.exact_quantiles(df, "g", "v", [0.25, 0.5, 0.99], width=7.0).collect()}
    want = {
        r.g: tuple(r.p)
        for r in df.groupBy("g").agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.99))).alias("p")).collect()
    }
    assert got.keys() == want.keys()
    for g in got:
        assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(got[g], want[g])), g


def test_evolving_history_unions_schemas(spark):
    base = tempfile.mkdtemp(prefix="nearfield-evolve-")
    old = spark.createDataFrame([("a", 1)], "customer_id string, event_type int")
    new = spark.createDataFrame([("b", 2, 7.5)], "customer_id string, event_type int, max_distance_m double")
    old.write.parquet(f"{base}/old")
    new.write.parquet(f"{base}/new")
    got = {r.customer_id: r.max_distance_m for r in history.evolving_history(spark, [f"{base}/old", f"{base}/new"]).collect()}
    assert got == {"a": None, "b": 7.5}


def test_commune_lookup_by_name(spark):
    clean = cleaning.clean_geo(geo_df(spark))
    got = [r.ID for r in cleaning.commune_lookup(clean, "N").collect()]
    assert got == ["A", "B", "D", "G"]
    assert cleaning.commune_lookup(clean, "n").count() == 0  # communes compare exactly


def test_profile_and_clean_in_one_pass_equal_separate(spark):
    for df in (geo_df(spark), geo_df(spark).limit(0)):
        profile, clean = cleaning.profile_and_clean_geo(df)
        assert profile.collect() == profiling.geo_profile(df).collect()
        assert sorted(clean.collect()) == sorted(cleaning.clean_geo(df).collect())
    root = str(data_dir() / "odd")
    odd = spark.read.parquet(f"{root}/geo_records.parquet")
    profile, clean = cleaning.profile_and_clean_geo(odd)
    assert profile.collect() == profiling.geo_profile(odd).collect()
    assert sorted(clean.collect()) == sorted(cleaning.clean_geo(odd).collect())


def test_cutoff_rules_ignore_session_time_zone(spark):
    import datetime as dt

    from nearfield.sources.tables import GEO_SCHEMA

    day = dt.date(2025, 3, 3)
    rows = [
        ("a", "N", 350000.0, 6300000.0, day, dt.datetime(2025, 3, 4, 5, 59, 59), 1),  # on time
        ("b", "N", 350000.0, 6300000.0, day, dt.datetime(2025, 3, 4, 6, 0, 0), 1),  # exactly at the cutoff
        ("c", "N", 350000.0, 6300000.0, day, dt.datetime(2025, 3, 6, 0, 0, 0), 1),  # three days after
    ]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        seen = set()
        for tz in ("UTC", "America/Santiago", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            df = spark.createDataFrame(rows, GEO_SCHEMA)  # instants read as UTC
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = profiling.daily_profile_trend(df).collect()[0]
            seen.add((r.total_rows, r.late_rows))
        assert seen == {(3, 2)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)


def test_quality_checks_flag_schema_mismatch(spark):
    from nearfield.operators.quality import quality_checks
    from nearfield.sources.tables import GEO_KEY_TYPES

    good = geo_df(spark)
    bad = good.withColumn("latitud", F.col("latitud").cast("string"))  # wrong type on purpose
    missing = good.drop("comuna")
    obs = {}
    for name, df in (("good", good), ("bad", bad), ("missing", missing)):
        rows = {r.check_name: r for r in quality_checks(df, "geo_records", GEO_KEY_TYPES).collect()}
        obs[name] = (rows["schema_mismatch"].observed, rows["schema_mismatch"].breached)
    assert obs == {"good": (0.0, False), "bad": (1.0, True), "missing": (1.0, True)}
    empty = {r.check_name: r.observed for r in quality_checks(good.limit(0), "geo_records", GEO_KEY_TYPES).collect()}
    assert all(v == 0.0 for v in empty.values())
