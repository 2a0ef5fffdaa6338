"""Jobs that release daily results: in order, jointly, and again once late files have landed.

All of them keep their tables in a ``ReleaseStore``. The heavy work for all open
days runs in one plan, as the day is part of every key. Its results are then
released in small steps, so a job that stops goes on where it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.functions import DEFAULT_RADIUS, cutoff_seconds
from nearfield.plans import jobs
from nearfield.sources.history import as_date, monday_of
from nearfield.sources.releases import ReleaseStore

KEEP_STAGED_DAYS = 30
MAX_NULL_RATE = 0.05

STAGED_GEO = T.StructType().add("load_date", "date").add("ID", "string").add("comuna", "string").add("east", "double").add("north", "double")
STAGED_LABELS = T.StructType().add("load_date", "date").add("ID", "string").add("events", T.ArrayType(T.IntegerType()))
PAIRS = jobs._STAGED_PAIR_SCHEMA
SUMMARY = jobs.STORED_SUMMARY
ALERTS = T.StructType().add("run_date", "date").add("status", "string").add("null_rate", "double")
PROFILE = T.StructType().add("run_date", "date").add("location_rows", "long").add("label_rows", "long")


def on_time() -> Column:
    """True for rows that landed before 06:00 UTC of the day after their delivery day."""
    return F.unix_seconds("landed_at") < cutoff_seconds("load_date", 1, 6)


def _between(start: dt.date, end: dt.date) -> Column:
    return F.col("load_date").between(F.lit(start), F.lit(end))


def _per_day(rows: DataFrame, date: str, *measures: Column) -> dict[dt.date, tuple]:
    """Measures of each day; one row for each, so small enough for the driver."""
    return {r[0]: tuple(r)[1:] for r in rows.groupBy(date).agg(*measures).collect()}


def _days_of(rows: DataFrame, date: str) -> list[dt.date]:
    return sorted(r[0] for r in rows.select(date).distinct().collect())


def daily_release_job(
    geo: DataFrame, labels: DataFrame, start: str, end: str, out_root: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Take each delivery day from raw rows to the published history, or hold it back with an alert.

    A day's rows that landed on time are staged (clean locations and label
    sets), paired and summarised. The day is held back if it has no locations or
    no labels, or if too many summary rows lack a commune. Otherwise its summary
    joins the published history. Staged days leave after ``KEEP_STAGED_DAYS``.

    Days are released in order, each in one step that switches all its tables. A
    day counts as finished from then on: later calls leave it as it is and start
    with the first day that isn't. Returns one row for each day of the range.
    """
    store = ReleaseStore(geo.sparkSession, out_root)
    finished = {dt.date.fromisoformat(r["note"]["run_date"]): r["note"] for r in store.releases()}
    open_days = [d for d in jobs._days(start, end) if d not in finished]
    if open_days:
        wanted = _between(open_days[0], open_days[-1]) & on_time()
        geo, labels = geo.where(wanted), labels.where(wanted)
        staged = {"staged_geo": (jobs._daily_first_record(geo), "load_date"), "staged_labels": (jobs._daily_label_sets(labels), "load_date")}
        run = store.write(staged)
        clean = store.written("staged_geo", run, STAGED_GEO)
        pairs = jobs.staged_pairs(clean, store.written("staged_labels", run, STAGED_LABELS), radius)
        pair_run = store.write({"pairs": (pairs, "processing_date")})
        pairs = store.written("pairs", pair_run, PAIRS)
        summary_run = store.write({"summary": (jobs.daily_summary(pairs), "processing_date")})
        summary = store.written("summary", summary_run, SUMMARY)

        rows = F.count(F.lit(1))
        locations, labelled, customers, paired = (
            {d: n for d, (n,) in _per_day(t, c, rows).items()}
            for t, c in ((geo, "load_date"), (labels, "load_date"), (clean, "load_date"), (pairs, "processing_date"))
        )
        summaries = _per_day(summary, "processing_date", rows, F.count_if(F.col("comuna").isNull()))
        notes = []
        for day in open_days:
            n, nulls = summaries.get(day, (0, 0))
            rate = nulls / n if n else 0.0
            checks = {"missing_locations": not locations.get(day), "missing_labels": not labelled.get(day), "quality_breach": rate > MAX_NULL_RATE}
            status = next((name for name, failed in checks.items() if failed), "published")
            notes.append({"run_date": day.isoformat(), "staged_customers": customers.get(day, 0), "pairs": paired.get(day, 0), "summary_rows": n, "null_rate": rate, "status": status})
        held = [(dt.date.fromisoformat(n["run_date"]), n["status"], n["null_rate"]) for n in notes if n["status"] != "published"]
        alert_run = store.write({"alerts": (geo.sparkSession.createDataFrame(held, ALERTS), "run_date")})

        staged_days = set(store.days("staged_geo")) | set(store.days("staged_labels"))
        for day, note in zip(open_days, notes):
            published = note["status"] == "published"
            changes = [(name, day, run) for name in staged] + [("pairs", day, pair_run)]
            changes.append(("summary", day, summary_run) if published else ("alerts", day, alert_run))
            staged_days.add(day)
            expired = {d for d in staged_days if d <= day - dt.timedelta(days=KEEP_STAGED_DAYS)}
            changes += [(name, d, None) for d in sorted(expired) for name in staged]
            staged_days -= expired
            finished[day] = note
            stored = [n for d, n in finished.items() if monday_of(d) == monday_of(day) and n["status"] == "published"]
            note["week_rows"] = sum(n["summary_rows"] for n in stored)
            store.release(changes, note)
    rows = [{**finished[d], "run_date": d} for d in jobs._days(start, end)]
    schema = "run_date date, staged_customers bigint, pairs bigint, summary_rows bigint, null_rate double, status string, week_rows bigint"
    return geo.sparkSession.createDataFrame(rows, schema)


def publish_on_time(geo: DataFrame, labels: DataFrame, out_root: str, radius: float = DEFAULT_RADIUS) -> int:
    """Publish every day's summary from the rows that landed on time. Returns the version's number."""
    store = ReleaseStore(geo.sparkSession, out_root)
    pairs = jobs.daily_pairs(geo.where(on_time()), labels.where(on_time()), radius)
    run = store.write({"summary": (jobs.daily_summary(pairs), "processing_date")})
    return store.release([("summary", day, run) for day in _days_of(geo, "load_date")])


def restate_late_days(geo: DataFrame, labels: DataFrame, out_root: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Restate the published days that late rows change, and return the summary rows that differ.

    Only days with rows that landed late are summarised again, from all their
    rows. Those whose summary differs from the published one get a new version in
    one release; all other days keep their files. Earlier versions stay readable.

    One row for each summary row that is new (``added``) or counts other
    neighbours than before (``changed``), with the published count.
    """
    store = ReleaseStore(geo.sparkSession, out_root)
    late = sorted({d for table in (geo, labels) for d in _days_of(table.where(~on_time()), "load_date")})
    affected = F.col("load_date").isin(late) if late else F.lit(False)
    run = store.write({"summary": (jobs.daily_summary(jobs.daily_pairs(geo.where(affected), labels.where(affected), radius)), "processing_date")})
    keys = ["processing_date", "customer_id", "event_type"]
    before = store.read("summary", SUMMARY, days=late).select(*keys, F.col("nearby_count").alias("published_count"))
    after = store.written("summary", run, SUMMARY).join(before, keys, "left")
    added = F.col("published_count").isNull()
    changes = after.where(added | (F.col("published_count") != F.col("nearby_count"))).select(
        *keys, "comuna", F.when(added, "added").otherwise("changed").alias("change"), "published_count", "nearby_count", "avg_distance_m", "min_distance_m"
    )
    change_run = store.write({"changes": (changes, "processing_date")})
    changed = store.written("changes", change_run, changes.schema)
    days = _days_of(changed, "processing_date")
    if days:
        store.release([("summary", d, run) for d in days] + [("changes", d, change_run) for d in days])
    return changed


def joint_publish_job(
    geo: DataFrame, labels: DataFrame, start: str, end: str, out_root: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Publish each day's profile, pairs and summary at once, and count what readers then find.

    One release switches all three tables for every day of the range, also to
    empty ones. Until then, readers keep the earlier version of all of them.
    """
    spark, days = geo.sparkSession, jobs._days(start, end)
    store, wanted = ReleaseStore(spark, out_root), _between(days[0], days[-1])
    geo, labels = geo.where(wanted), labels.where(wanted)
    counts = geo.select("load_date", F.lit(1).alias("g"), F.lit(0).alias("l")).unionByName(labels.select("load_date", F.lit(0).alias("g"), F.lit(1).alias("l")))
    profile = spark.createDataFrame([(d,) for d in days], "load_date date").join(counts, "load_date", "left").groupBy(F.col("load_date").alias("run_date"))
    profile = profile.agg(F.coalesce(F.sum("g"), F.lit(0)).alias("location_rows"), F.coalesce(F.sum("l"), F.lit(0)).alias("label_rows"))
    run = store.write({"profile": (profile, "run_date"), "pairs": (jobs.daily_pairs(geo, labels, radius), "processing_date")})
    summary_run = store.write({"summary": (jobs.daily_summary(store.written("pairs", run, PAIRS)), "processing_date")})
    store.release([(name, d, r) for d in days for name, r in (("profile", run), ("pairs", run), ("summary", summary_run))])

    def per_day(name: str, schema: T.StructType, *measures: Column) -> DataFrame:
        return store.read(name, schema, days=days).groupBy(F.col("processing_date").alias("run_date")).agg(*measures)

    rows = F.count(F.lit(1))
    pairs = per_day("pairs", PAIRS, rows.alias("pair_rows"))
    summary = per_day("summary", SUMMARY, rows.alias("summary_rows"), F.sum("nearby_count").alias("nearby_total"))
    found = store.read("profile", PROFILE, days=days).join(pairs, "run_date", "left").join(summary, "run_date", "left")
    return found.select("run_date", "location_rows", "label_rows", "pair_rows", "summary_rows", "nearby_total").na.fill(0)


def store_weeks(features: DataFrame, out_root: str) -> DataFrame:
    """Store a table by ``week_start``, replacing only the weeks it holds, and return these as stored."""
    store = ReleaseStore(features.sparkSession, out_root)
    run = store.write({"features": (features, "week_start")})
    weeks = _days_of(store.written("features", run, features.schema), "week_start")
    store.release([("features", week, run) for week in weeks])
    return store.read("features", features.schema, days=weeks)
