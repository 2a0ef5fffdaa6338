"""Connected components against union-find; job reruns replace only their date."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from nearfield.operators import cleaning, features
from nearfield.operators.clusters import proximity_clusters
from nearfield.plans import jobs
from nearfield.sources.history import read_history
from tests.conftest import data_dir
from tests.fixtures import geo_df, labels_df


def _union_find(edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_clusters_match_union_find(spark):
    root = str(data_dir() / "sf0.01")
    geo = spark.read.parquet(f"{root}/geo_records.parquet")
    lab = spark.read.parquet(f"{root}/label_records.parquet")
    pairs = features.radius_pairs(features.labelled_points(cleaning.clean_geo(geo), cleaning.label_sets(lab)))
    edges = [(r.customer_id, r.nearby_customer_id) for r in pairs.collect()]
    want = _union_find(edges)
    got = {r.customer_id: (r.cluster_id, r.cluster_size, r.cluster_pairs) for r in proximity_clusters(pairs).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    sizes = {}
    for n, root_id in want.items():
        sizes[root_id] = sizes.get(root_id, 0) + 1
    assert all(v[1] == sizes[v[0]] for v in got.values())
    edge_count = {}
    for a, _ in edges:
        edge_count[want[a]] = edge_count.get(want[a], 0) + 1
    assert all(v[2] == edge_count[v[0]] for v in got.values())


def test_proximity_job_rerun_replaces_only_its_date(spark):
    out = tempfile.mkdtemp(prefix="nearfield-job-")
    geo, lab = geo_df(spark), labels_df(spark)
    first = jobs.proximity_job(geo, lab, "2025-03-30", out)
    assert first.count() == 5
    jobs.proximity_job(geo, lab, "2025-03-31", out)
    jobs.proximity_job(geo, lab, "2025-03-30", out)  # rerun, same inputs
    hist = read_history(spark, f"{out}/summary")
    per_date = {str(r[0]): r[1] for r in hist.groupBy("processing_date").count().collect()}
    assert per_date == {"2025-03-30": 5, "2025-03-31": 5}
    # a rerun that yields no pairs replaces the date's rows with nothing
    far = geo.where(F.col("ID").isin("F", "H"))
    assert jobs.proximity_job(far, lab, "2025-03-30", out).count() == 0
    hist = read_history(spark, f"{out}/summary")
    assert {str(r[0]) for r in hist.select("processing_date").distinct().collect()} == {"2025-03-31"}
    weeks = {str(r[0]) for r in hist.select("week_start").distinct().collect()}
    assert weeks == {"2025-03-31"}


def test_backfill_equals_daily_runs(spark):
    out = tempfile.mkdtemp(prefix="nearfield-backfill-")
    day2 = dt.date(2025, 3, 4)
    geo = geo_df(spark).unionByName(geo_df(spark, day=day2).where(F.col("ID") != "A"))
    lab = labels_df(spark).unionByName(labels_df(spark, day=day2))
    both = jobs.backfill_job(geo, lab, "2025-03-03", "2025-03-05", out)
    per_day = {str(r[0]): r[1] for r in both.groupBy("processing_date").count().collect()}
    one = jobs.backfill_job(geo.where(F.col("load_date") == day2), lab.where(F.col("load_date") == day2),
                            "2025-03-04", "2025-03-04", tempfile.mkdtemp(prefix="nearfield-day-"))
    assert per_day["2025-03-04"] == one.count()
    assert per_day["2025-03-03"] == 5


def test_clustered_pair_store_files_cover_narrow_cell_ranges(spark):
    import glob

    import pyarrow.parquet as pq

    root = str(data_dir() / "sf0.01")
    geo = spark.read.parquet(f"{root}/geo_records.parquet")
    lab = spark.read.parquet(f"{root}/label_records.parquet")
    out = tempfile.mkdtemp(prefix="nearfield-clustered-")
    stored = jobs.clustered_pair_store(geo, lab, "2025-03-30", out, rows_per_file=100)
    pairs = features.radius_pairs(features.labelled_points(cleaning.clean_geo(geo), cleaning.label_sets(lab)))
    assert stored.count() == pairs.count()
    ranges = []
    for f in glob.glob(f"{out}/clustered_pairs/week_start=*/processing_date=*/*.parquet"):
        meta = pq.ParquetFile(f).metadata
        if meta.num_rows == 0:
            continue
        col = meta.schema.names.index("cell")
        stats = [meta.row_group(i).column(col).statistics for i in range(meta.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    ranges.sort()
    assert len(ranges) > 1
    # consecutive files share at most their boundary cell
    assert all(b[0] >= a[1] for a, b in zip(ranges, ranges[1:]))


def test_quality_gate_blocks_publishing_on_breach(spark):
    import os

    out = tempfile.mkdtemp(prefix="nearfield-gate-")
    checks = {(r.table_name, r.check_name): r for r in jobs.quality_gate_job(geo_df(spark), labels_df(spark), "2025-03-30", out).collect()}
    assert len(checks) == 12
    assert checks[("geo_records", "duplicate_rate")].breached  # E appears twice in 13 rows
    assert checks[("geo_records", "schema_mismatch")].observed == 0.0
    assert not os.path.exists(f"{out}/summary")
    # the same customers without defects pass and publish
    clean_rows = [("A", "N", 350000.0, 6300000.0), ("B", "N", 350030.0, 6300040.0), ("D", "N", 350000.0, 6300000.0)]
    clean_labels = [("A", 1), ("B", 2), ("D", 1)]
    ok = jobs.quality_gate_job(geo_df(spark, clean_rows), labels_df(spark, clean_labels), "2025-03-30", out)
    assert not any(r.breached for r in ok.collect())
    published = read_history(spark, f"{out}/summary").collect()
    assert {(r.customer_id, r.event_type) for r in published} == {("A", 1), ("B", 2)}


def test_weekly_upsert_is_idempotent_and_keeps_other_dates(spark):
    from nearfield.sources.tables import SUMMARY_SCHEMA

    hist_rows = [
        ("A", "N", 1, 9, 1.0, 1.0, None, dt.date(2025, 3, 3), dt.date(2025, 3, 3)),  # replaced
        ("A", "N", 1, 9, 1.0, 1.0, None, dt.date(2025, 3, 3), dt.date(2025, 3, 3)),  # repeat, replaced
        ("Q", "N", 2, 1, 2.0, 2.0, 2.0, dt.date(2025, 3, 3), dt.date(2025, 3, 3)),  # untouched key
        ("A", "N", 1, 4, 3.0, 3.0, 3.0, dt.date(2025, 3, 2), dt.date(2025, 2, 24)),  # other date
        ("A", "N", 1, 4, 3.0, 3.0, 3.0, dt.date(2025, 3, 2), dt.date(2025, 2, 24)),  # exact repeat stays
    ]
    history_df = spark.createDataFrame(hist_rows, SUMMARY_SCHEMA)
    out = tempfile.mkdtemp(prefix="nearfield-upsert-")
    once = jobs.weekly_upsert_job(history_df, geo_df(spark), labels_df(spark), "2025-03-03", out)
    rows = sorted(tuple(r) for r in once.collect())
    twice = jobs.upsert(once, jobs.weekly_updates(geo_df(spark), labels_df(spark), "2025-03-03"))
    assert sorted(tuple(r) for r in twice.collect()) == rows
    a = [r for r in once.collect() if r.customer_id == "A" and r.processing_date == dt.date(2025, 3, 3)]
    assert sorted((r.event_type, r.nearby_count, r.max_distance_m) for r in a) == [(1, 3, 50.0), (2, 3, 50.0)]
    assert sum(1 for r in once.collect() if r.processing_date == dt.date(2025, 3, 2)) == 2
    assert any(r.customer_id == "Q" for r in once.collect())
    week = spark.read.parquet(f"{out}/weekly/week=2025-03-03").count()
    assert week == sum(1 for r in once.collect() if r.processing_date >= dt.date(2025, 3, 3))


def test_daily_staging_keeps_one_row_per_day_and_customer(spark):
    out = tempfile.mkdtemp(prefix="nearfield-staging-")
    day2 = dt.date(2025, 3, 4)
    geo = geo_df(spark).unionByName(geo_df(spark)).unionByName(geo_df(spark, day=day2))
    staged = jobs.daily_staging_job(geo, labels_df(spark), "2025-03-04", out)
    per_day = {str(r[0]): r[1] for r in staged.groupBy("load_date").count().collect()}
    assert per_day == {"2025-03-03": 9, "2025-03-04": 9}
    # re-staging with a changed second day replaces only that day
    geo2 = geo_df(spark).unionByName(geo_df(spark, day=day2).where(F.col("ID") != "A"))
    again = jobs.daily_staging_job(geo2, labels_df(spark), "2025-03-04", out)
    per_day = {str(r[0]): r[1] for r in again.groupBy("load_date").count().collect()}
    assert per_day == {"2025-03-03": 9, "2025-03-04": 8}


def test_command_line_daily_and_query(spark):
    from nearfield.plans import cli

    root = str(data_dir() / "sf0.001")
    out = tempfile.mkdtemp(prefix="nearfield-cli-")
    cli.main(["daily", "--input-path", root, "--output-path", out, "--run-date", "2025-03-30"])
    summary = read_history(spark, f"{out}/summary")
    assert summary.count() == catalog_summary_count(spark, root)
    cli.main(["query", "label_profile", "--input-path", root, "--output-path", out])
    assert spark.read.parquet(f"{out}/label_profile").count() == 1


def catalog_summary_count(spark, root):
    from nearfield.plans import catalog

    return catalog.neighbor_summary(spark, root).count()
