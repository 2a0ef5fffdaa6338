"""Stream jobs: results equal the batch definition, and a rerun adds nothing."""

import tempfile

import pytest

from nearfield.operators import cleaning
from nearfield.streaming import jobs as st
from tests.conftest import data_dir
from tests.helpers import rows


def test_label_sets_stream_equals_batch_and_resumes(spark):
    root = str(data_dir() / "sf0.001")
    out = tempfile.mkdtemp(prefix="nearfield-stream-")
    first = rows(st.stream_label_sets(spark, root, out).select("ID", "events").collect())
    batch = rows(cleaning.label_sets(spark.read.parquet(f"{root}/label_records.parquet")).collect())
    assert first == batch
    again = rows(st.stream_label_sets(spark, root, out).select("ID", "events").collect())
    assert again == first


def test_daily_counts_rerun_does_not_double_count(spark):
    root = str(data_dir() / "sf0.001")
    out = tempfile.mkdtemp(prefix="nearfield-stream-")
    a = rows(st.stream_daily_quality_counts(spark, root, out).collect())
    b = rows(st.stream_daily_quality_counts(spark, root, out).collect())
    assert a == b and a


def test_ingest_routes_every_row_once(spark):
    root = str(data_dir() / "sf0.001")
    out = tempfile.mkdtemp(prefix="nearfield-stream-")
    got = st.stream_raw_ingest(spark, root, out)
    assert got.count() == spark.read.parquet(f"{root}/geo_records.parquet").count()
    assert st.stream_raw_ingest(spark, root, out).count() == got.count()


def test_daily_counts_emit_only_closed_days(spark):
    root = str(data_dir() / "sf0.001")
    out = tempfile.mkdtemp(prefix="nearfield-stream-")
    final = {r.load_date: r for r in st.stream_daily_quality_counts(spark, root, out).collect()}
    emitted = spark.read.parquet(f"{out}/emitted").drop("batch").collect()
    latest = spark.read.parquet(f"{root}/geo_records.parquet").agg({"landed_at": "max"}).first()[0]
    assert emitted
    for r in emitted:
        assert r.asDict() == final[r.load_date].asDict()
    import datetime as dt

    closed = {d for d in final if dt.datetime.combine(d + dt.timedelta(days=3), dt.time()) <= latest.replace(tzinfo=None)}
    assert {r.load_date for r in emitted} == closed


def test_label_sets_state_across_many_batches(spark):
    from pyspark.sql import functions as F

    root = str(data_dir() / "sf0.01")
    # the same label table stored as several files, one file per micro-batch
    src = tempfile.mkdtemp(prefix="nearfield-src-")
    labels = spark.read.parquet(f"{root}/label_records.parquet")
    labels.orderBy("landed_at").repartitionByRange(4, "landed_at").write.parquet(f"{src}/label_records.parquet")
    out = tempfile.mkdtemp(prefix="nearfield-stream-")
    got = st.stream_label_sets(spark, src, out, max_files_per_trigger=1)
    want = cleaning.label_sets(labels).join(
        labels.where(F.col("ID").isNotNull() & F.col("event").isNotNull())
        .groupBy("ID")
        .agg(F.min("landed_at").alias("first_landed_at")),
        "ID",
    )
    assert rows(got.collect()) == rows(want.select("ID", "events", "first_landed_at").collect())
    import os

    commits = [p for p in os.listdir(f"{out}/_checkpoint/commits") if p.isdigit()]
    assert len(commits) >= 4


def test_geo_stream_results_do_not_depend_on_batching(spark):
    root = str(data_dir() / "sf0.001")
    src = tempfile.mkdtemp(prefix="nearfield-src-")
    geo = spark.read.parquet(f"{root}/geo_records.parquet")
    geo.repartitionByRange(3, "landed_at").write.parquet(f"{src}/geo_records.parquet")
    for job in (st.stream_daily_quality_counts, st.stream_commune_daily_customers, st.stream_raw_ingest):
        one = rows(job(spark, root, tempfile.mkdtemp(prefix="nearfield-one-")).collect())
        many = rows(job(spark, src, tempfile.mkdtemp(prefix="nearfield-many-"), max_files_per_trigger=1).collect())
        assert one == many, job.__name__


def test_label_changes_are_compacted_without_loss(spark, monkeypatch):
    root = str(data_dir() / "sf0.001")
    src, out = tempfile.mkdtemp(prefix="nearfield-src-"), tempfile.mkdtemp(prefix="nearfield-stream-")
    labels = spark.read.parquet(f"{root}/label_records.parquet")
    labels.repartitionByRange(5, "landed_at").write.parquet(f"{src}/label_records.parquet")
    monkeypatch.setattr(st, "COMPACT_EVERY", 2)
    got = st.stream_label_sets(spark, src, out, max_files_per_trigger=1)
    assert rows(got.select("ID", "events").collect()) == rows(cleaning.label_sets(labels).collect())
    assert spark.read.parquet(f"{out}/compacted").select("batch").distinct().count() == 2


def test_summary_stream_survives_a_stop_and_any_batching(spark, monkeypatch):
    root = str(data_dir() / "sf0.001")
    src, out = tempfile.mkdtemp(prefix="nearfield-src-"), tempfile.mkdtemp(prefix="nearfield-stream-")
    for table, files in (("geo_records", 2), ("metro_geo_records", 1), ("label_records", 3), ("metro_label_records", 2)):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(files).write.parquet(f"{src}/{table}.parquet")
    whole = rows(st.stream_proximity_summary(spark, root, tempfile.mkdtemp(prefix="nearfield-one-")).collect())
    release, stops = st.ReleaseStore.release, [2]

    def stop(store, changes, note=None):
        if note["batch"] in stops:
            raise RuntimeError("stopped")
        return release(store, changes, note)

    monkeypatch.setattr(st.ReleaseStore, "release", stop)
    with pytest.raises(Exception, match="stopped"):
        st.stream_proximity_summary(spark, src, out, max_files_per_trigger=1)
    stops.clear()
    assert rows(st.stream_proximity_summary(spark, src, out, max_files_per_trigger=1).collect()) == whole
