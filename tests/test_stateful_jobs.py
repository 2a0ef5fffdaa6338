"""Jobs and streams that build on what earlier runs stored, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nearfield.operators.regions import exact_quantiles
from nearfield.plans import jobs
from nearfield.sources.tables import GEO_SCHEMA, LABEL_SCHEMA, LANDINGS_SCHEMA, SUMMARY_SCHEMA
from nearfield.streaming import jobs as streams

ACCEPTED = (500_000.0, 6_000_000.0)


def _at(day, hour=3):
    return dt.datetime(2025, 3, day, hour, tzinfo=dt.timezone.utc)


def _inputs(spark, days, valid=True):
    """Two labelled customers 5 m apart on each day."""
    east, north = ACCEPTED if valid else (0.0, 0.0)
    geo = [(f"c{i}", "k", east + 5 * i, north, dt.date(2025, 3, d), _at(d), 1) for d in days for i in (0, 1)]
    labels = [(f"c{i}", 2, dt.date(2025, 3, d), _at(d), 1) for d in days for i in (0, 1)]
    return spark.createDataFrame(geo, GEO_SCHEMA), spark.createDataFrame(labels, LABEL_SCHEMA)


def test_days_of_one_week_add_up(spark, tmp_path):
    history = spark.createDataFrame([("old", "k", 2, 1, 1.0, 1.0, None, dt.date(2025, 2, 20), dt.date(2025, 2, 17))], SUMMARY_SCHEMA)
    geo, labels = _inputs(spark, (3, 4))
    for day in ("2025-03-03", "2025-03-04", "2025-03-04"):
        merged = jobs.weekly_upsert_job(history, geo, labels, day, str(tmp_path))
    assert sorted(r.processing_date.day for r in merged.collect()) == [3, 4, 20]
    # A version that was never completed changes nothing.
    (tmp_path / "weekly" / "week=2025-03-03" / "version=9").mkdir()
    merged = jobs.weekly_upsert_job(history, geo, labels, "2025-03-03", str(tmp_path))
    assert sorted(r.processing_date.day for r in merged.collect()) == [3, 4, 20]


def test_staging_empties_expired_and_invalid_days(spark, tmp_path):
    out = str(tmp_path)
    assert jobs.daily_staging_job(*_inputs(spark, (3, 4, 20)), "2025-03-20", out).count() == 6
    geo, labels = _inputs(spark, (20,))
    bad, _ = _inputs(spark, (4,), valid=False)
    kept = jobs.daily_staging_job(geo.unionByName(bad), labels, "2025-03-21", out, keep_days=18)
    assert {r.load_date.day for r in kept.collect()} == {20}
    for table in ("staged_geo", "staged_labels"):
        assert {r.load_date.day for r in spark.read.parquet(f"{out}/{table}").collect()} == {20}
    assert jobs.daily_staging_job(bad, labels.where("false"), "2025-03-04", str(tmp_path / "none")).count() == 0


def _folder(tmp_path, table, frames):
    for frame in frames:
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))


def test_closed_days_are_emitted_once(spark, tmp_path):
    _folder(tmp_path, "geo_records", [_inputs(spark, (d,))[0] for d in (3, 10, 17, 24)])
    streams.stream_daily_quality_counts(spark, str(tmp_path), str(tmp_path / "out"), max_files_per_trigger=1)
    days = [r.load_date.day for r in spark.read.parquet(str(tmp_path / "out" / "emitted")).collect()]
    assert len(days) == len(set(days)) and set(days) >= {3, 10, 17}


def test_rejected_rows_alone_are_quarantined(spark, tmp_path):
    _folder(tmp_path, "geo_records", [_inputs(spark, (3,), valid=False)[0]])
    got = streams.stream_raw_ingest(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert [r.reason for r in got] == ["out_of_bounds"] * 2


def test_a_silent_source_raises_one_alert_a_day(spark, tmp_path):
    def landing(i, source, day):
        return (i, source, dt.date(2025, 3, day), _at(day, 5), f"{source}/{day}", 1, 1)

    files = [landing(d, "geo", d) for d in range(3, 10)] + [landing(100 + d, "labels", d) for d in (3, 4)]
    _folder(tmp_path, "landings", [spark.createDataFrame([f], LANDINGS_SCHEMA) for f in sorted(files, key=lambda f: f[3])])
    streams.stream_file_arrivals(spark, str(tmp_path), str(tmp_path / "out"), max_files_per_trigger=2)
    alerts = sorted((r.source, r.load_date.day) for r in spark.read.parquet(str(tmp_path / "out" / "alerts")).collect())
    assert [a for a in alerts if a[0] == "labels"] == [("labels", d) for d in range(5, 8)] + ([("labels", 8)] if ("labels", 8) in alerts else [])


@pytest.mark.parametrize("n", [1, 2, 5, 1000])
def test_quantiles_are_exact_with_many_ties(spark, n):
    rows = [("g", float((i * 7919) % 997 // 3 * 3)) for i in range(n)] + [("h", -5.5)]
    table = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q_0, r.q_1) for r in exact_quantiles(table, "g", "v", [0.25, 0.75], width=10.0).collect()}
    exp = {r.g: r.p for r in table.groupBy("g").agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.75))).alias("p")).collect()}
    assert got == {g: pytest.approx(tuple(p)) for g, p in exp.items()}


def test_repairing_a_repaired_history_changes_nothing(spark, tmp_path):
    tuesday, run = dt.date(2025, 2, 4), dt.date(2025, 2, 6)
    stored = [("a", "k", 2, 1, 1.0, 1.0, None, run, tuesday), ("b", None, 1, 1, 2.0, 2.0, 2.0, run, tuesday)]
    twice = [("b", None, 1, 3, 2.0, 2.0, 2.0, run, tuesday)]
    history = spark.createDataFrame(stored * 2 + twice, SUMMARY_SCHEMA)
    once = jobs.history_repair_job(history, str(tmp_path))
    first = sorted(once.collect(), key=str)
    assert [(r.customer_id, r.nearby_count, r.conflict) for r in first] == [("a", 1, False), ("b", 1, True), ("b", 3, True)]
    assert {r.week_start for r in first} == {dt.date(2025, 2, 3)}
    again = jobs.history_repair_job(once.drop("conflict"), str(tmp_path))
    assert sorted(again.collect(), key=str) == first == sorted(once.collect(), key=str)


def test_pair_lookup_finds_both_sides(spark, tmp_path):
    geo, labels = _inputs(spark, (3,))
    pairs = jobs.clustered_pair_store(geo, labels, "2025-03-03", str(tmp_path))

    def found(ids):
        return sorted((r.customer_id, r.neighbour_id, r.distance_m) for r in jobs.customer_pairs(pairs, ids).collect())

    assert found(["c1", "c1", None, "C0"]) == [("c1", "c0", 5.0)]
    assert found([f"x{i}" for i in range(25)] + ["c0", "c1"]) == [("c0", "c1", 5.0), ("c1", "c0", 5.0)]
    assert found([f"x{i}" for i in range(20_000)] + ["c1"]) == [("c1", "c0", 5.0)]
    assert found([]) == []


def test_a_stopped_backfill_goes_on_where_it_was(spark, tmp_path, monkeypatch):
    geo, labels = _inputs(spark, (3, 4, 5))
    done, work = [], jobs._backfill_days

    def until(last):
        def days(geo, labels, lo, hi, *rest):
            if lo.day > last:
                raise RuntimeError("stopped")
            done.append(lo.day)
            work(geo, labels, lo, hi, *rest)

        monkeypatch.setattr(jobs, "_backfill_days", days)

    def run():
        return jobs.backfill_job(geo, labels, "2025-03-03", "2025-03-05", str(tmp_path), batch_days=1)

    until(4)
    with pytest.raises(RuntimeError):
        run()
    until(5)
    assert sorted(r.processing_date.day for r in run().collect()) == [3, 4, 5]
    assert done == [3, 4, 5]
    run()  # a complete backfill starts anew
    assert done == [3, 4, 5] * 2


def test_a_backfill_stopped_while_publishing_keeps_its_pairs(spark, tmp_path, monkeypatch):
    geo, labels = _inputs(spark, (3, 4))

    def run():
        return jobs.backfill_job(geo, labels, "2025-03-03", "2025-03-04", str(tmp_path)).count()

    with monkeypatch.context() as stopped:
        stopped.setattr(jobs, "daily_summary", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run()
    with monkeypatch.context() as found:
        found.setattr(jobs, "daily_pairs", lambda *_: 1 / 0)  # not needed again
        assert run() == 2
    assert run() == 2


def test_a_day_that_left_the_input_has_no_stored_pairs(spark, tmp_path):
    def stored(days):
        return sorted(r.processing_date.day for r in jobs.store_daily_pairs(jobs.daily_pairs(*_inputs(spark, days)), str(tmp_path)).collect())

    assert stored((3, 4)) == [3, 4]
    assert stored((4,)) == [4]


def test_empty_and_missing_communes_stay_apart(spark, tmp_path):
    run, monday = dt.date(2025, 2, 20), dt.date(2025, 2, 17)
    rows = [(c, k, 2, n, 1.0, 1.0, None, run, monday) for c, k, n in (("a", "", 3), ("b", None, 2), ("c", "7", 1))]
    got = jobs.curated_summary_job(spark.createDataFrame(rows, SUMMARY_SCHEMA), "2025-02-17", str(tmp_path)).collect()
    assert [(r.comuna, r.proximity_events) for r in got] == [("", 3), (None, 2), ("7", 1)]


def test_an_area_lookup_reads_few_files(spark, tmp_path):
    size, far = 16, 100.0  # couples 5 m apart on a square grid
    places = [(f"{x:02}{y:02}{i}", 500_000 + far * x + 5 * i, 6_000_000 + far * y) for x in range(size) for y in range(size) for i in (0, 1)]
    geo = [(c, "k", e, n, dt.date(2025, 3, 3), _at(3), 1) for c, e, n in places]
    labels = [(c, 2, dt.date(2025, 3, 3), _at(3), 1) for c, _, _ in places]
    feeds = spark.createDataFrame(geo, GEO_SCHEMA), spark.createDataFrame(labels, LABEL_SCHEMA)
    pairs = jobs.clustered_pair_store(*feeds, "2025-03-03", str(tmp_path), rows_per_file=size)
    east, north = 500_000 + 3 * far, 6_000_000 + 5 * far
    found = jobs.area_pairs(pairs, east + 5, east + far, north, north)  # its west edge runs through a higher customer
    assert sorted(r.customer_id for r in found.collect()) == ["03050", "04050"]
    assert jobs.area_pairs(pairs, east + far, east, north, north).count() == 0
    files = pairs.groupBy(F.input_file_name()).agg(*[f(c) for c in ("east_m", "north_m") for f in (F.min, F.max)]).collect()
    assert len(files) >= 12 and sum(r[2] - r[1] < far * size / 2 and r[4] - r[3] < far * size / 2 for r in files) >= len(files) * 0.8
