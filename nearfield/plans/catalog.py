"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables
(``geo_records``, ``label_records``, ``landings``, ``summary_history``,
``commune_boxes``) and returns a DataFrame. Parameterised queries take their
parameters as keyword arguments; the defaults below fit the raw delivery
window of the tables (2025-03-03 to 2025-03-30) and the stored history
(runs from 2025-02-03 to 2025-03-02).

Jobs that write (the daily run, backfills, upserts, gates, staging and
stream jobs) write under ``work_root(spark)``: the session's
``spark.checkpoint.dir``, the shared folder a cluster names for durable
intermediate data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.operators import activity as act
from nearfield.operators import cleaning as cln
from nearfield.operators import features as fea
from nearfield.operators import profiling as prof
from nearfield.operators import quality as qual
from nearfield.operators import regions as reg
from nearfield.operators import spatial as spa
from nearfield.plans import incremental as inc
from nearfield.plans import jobs
from nearfield.plans import releases as rel
from nearfield.plans import reports
from nearfield.sources import history as hist
from nearfield.sources import tables as tab
from nearfield.sources.views import register_views

# Default parameters of the parameterised queries.
RUN_DATE = "2025-03-30"  # last raw delivery day: the daily run over all raw rows
BACKFILL_START = "2025-03-03"  # the whole raw delivery window
BACKFILL_END = "2025-03-30"
STAGING_AS_OF = "2025-03-30"
UPSERT_RUN_DATE = "2025-03-03"  # first raw day, merged into the stored history
SNAPSHOT_AS_OF = "2025-02-23"
HISTORY_WEEK = "2025-W08"
CURATED_SINCE = "2025-02-17"


def work_root(spark: SparkSession) -> str:
    """Folder for job outputs: the session's checkpoint folder.

    A session that names none can't run jobs: a folder on the driver's own
    disk would be out of the executors' reach.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return f"{d.rstrip('/')}/nearfield"


def job_root(spark: SparkSession, name: str, root: str) -> str:
    """Output folder of one job over one input folder.

    Keyed by the input folder, so a rerun over the same input resumes or
    replaces its own outputs and never mixes with another input's.
    """
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/{name}/{tag}"


def _geo(spark: SparkSession, root: str) -> DataFrame:
    return tab.read_geo(spark, root)


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return tab.read_labels(spark, root)


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return cln.clean_geo(_geo(spark, root))


def _sets(spark: SparkSession, root: str) -> DataFrame:
    return cln.label_sets(_labels(spark, root))


def _points(spark: SparkSession, root: str) -> DataFrame:
    return fea.labelled_points(_clean(spark, root), _sets(spark, root))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return fea.radius_pairs(_points(spark, root))


def _both_feeds(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Raw locations and raw labels of both feeds together."""

    def both(first: str, second: str, columns: list[str]) -> DataFrame:
        return tab.read_table(spark, root, first).select(*columns).unionByName(tab.read_table(spark, root, second).select(*columns))

    return (
        both(tab.GEO, "metro_geo_records", ["ID", "comuna", "latitud", "longitud", "load_date", "landed_at"]),
        both(tab.LABELS, "metro_label_records", ["ID", "event", "load_date", "landed_at"]),
    )


# --- stored summary audits and commune analytics -------------------------


def summary_null_audit(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of customer, commune and event type over every stored summary row."""
    return qual.summary_null_audit(tab.read_history(spark, root))


def summary_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most repeated (customer, event type) keys in the stored summary."""
    return qual.summary_duplicate_audit(tab.read_history(spark, root))


def commune_bbox(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest raw easting and northing per commune, NaN ignored."""
    return reg.commune_bbox(_geo(spark, root))


def bbox_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Raw location rows outside their commune's trusted box."""
    return reg.bbox_outliers(_geo(spark, root), tab.read_boxes(spark, root))


def commune_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Located type 2 label rows per commune (repeats multiply) and the national total."""
    return reg.commune_event_counts(_labels(spark, root), _geo(spark, root))


def top_communes(spark: SparkSession, root: str) -> DataFrame:
    """First 20 communes by located type 2 events, dense-ranked, with percent share."""
    return reg.top_communes(commune_event_counts(spark, root))


def top_communes_rank(spark: SparkSession, root: str) -> DataFrame:
    """Communes with a competition rank of 20 or better by located type 2 events."""
    return reg.top_communes_rank(commune_event_counts(spark, root))


def commune_geo_stats(spark: SparkSession, root: str) -> DataFrame:
    """Coordinate statistics of located type 1 label rows per commune."""
    return reg.commune_geo_stats(_labels(spark, root), _geo(spark, root))


def commune_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Communes whose mean type 1 easting is over 10% from the mean of commune means."""
    return reg.commune_deviation(commune_geo_stats(spark, root))


def commune_event_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Stored summary rows of type 1 and type 2 per commune and their ratio."""
    return reg.commune_event_ratio(tab.read_history(spark, root))


def extreme_point_distance(spark: SparkSession, root: str) -> DataFrame:
    """Per commune, distance between the type 1 events of greatest and least easting."""
    return reg.extreme_point_distance(_labels(spark, root), _geo(spark, root))


def commune_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows outside their commune's 1.5 IQR quartile fences, with the failing axis."""
    return reg.commune_outliers(_geo(spark, root))


def commune_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per commune: labelled customers, paired customers, pairs and mean pair distance."""
    points = spa.durable(_points(spark, root))
    return reg.commune_metrics(points, spa.durable(fea.radius_pairs(points)))


def cross_commune_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs joining two different named communes, summarised per commune pair."""
    return reg.cross_commune_pairs(_pairs(spark, root))


def labelled_coverage_by_commune(spark: SparkSession, root: str) -> DataFrame:
    """Per commune: clean customers, labelled ones, and the labelled share."""
    return reg.labelled_coverage_by_commune(_clean(spark, root), _sets(spark, root))


# --- cleaning -------------------------------------------------------------


def bounds_filter(spark: SparkSession, root: str) -> DataFrame:
    """Raw location rows with both coordinates inside the valid UTM bounds."""
    return cln.bounds_filter(_geo(spark, root))


def clean_geo(spark: SparkSession, root: str) -> DataFrame:
    """One clean location per customer: valid point, non-NULL ID, first record kept."""
    return _clean(spark, root)


def clean_geo_latest(spark: SparkSession, root: str) -> DataFrame:
    """One clean location per customer, keeping its most recent valid record."""
    return cln.clean_geo_latest(_geo(spark, root))


def clean_geo_most_frequent(spark: SparkSession, root: str) -> DataFrame:
    """One clean location per customer, keeping its most frequent valid position."""
    return cln.clean_geo_most_frequent(_geo(spark, root))


def label_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct event values per customer from the raw labels."""
    return _sets(spark, root)


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw label rows per (customer, event value), NULL event included."""
    return cln.label_counts(_labels(spark, root))


def cleaning_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, dropped per cleaning reason, and kept, for both raw inputs."""
    return cln.cleaning_ledger(_geo(spark, root), _labels(spark, root))


def commune_lookup(spark: SparkSession, root: str, comuna: str | None = None) -> DataFrame:
    """Ten first clean customers of a commune; by default the commune with most raw rows.

    For the default, one pass over the raw rows groups them by (ID, commune),
    carrying row counts and each group's first valid record: commune totals
    and the clean survivors both derive from that durable table.
    """
    if comuna is not None:
        return cln.commune_lookup(_clean(spark, root), comuna)
    per = spa.durable(cln.first_valid_by_commune(_geo(spark, root)))
    busiest = (
        per.where(F.col("comuna").isNotNull())
        .groupBy("comuna")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.col("n").desc(), F.col("comuna"))
        .limit(1)
    )
    clean = cln.survivors_from_groups(per)
    picked = clean.join(F.broadcast(busiest.select("comuna")), "comuna")
    return picked.orderBy("ID").limit(10).select("ID", "comuna", "east", "north")


def orphan_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labelled IDs without a clean location, which the label join drops."""
    return cln.orphan_labels(_labels(spark, root), _geo(spark, root))


def position_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose valid records disagree: positions, spread and same-day conflicts."""
    from nearfield.operators.conflicts import position_conflicts as pc

    return pc(_geo(spark, root))


# --- the proximity core ---------------------------------------------------


def labelled_points(spark: SparkSession, root: str) -> DataFrame:
    """Clean locations of customers that have a label set."""
    return _points(spark, root)


def radius_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of labelled customers within 50 m, lower ID first."""
    return _pairs(spark, root).select(*fea.PAIR_COLUMNS)


def radius_pairs_all_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of clean customers within 50 m, with events when known."""
    return fea.radius_pairs_all_customers(_clean(spark, root), _sets(spark, root))


def radius_pairs_manhattan(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of labelled customers within 50 m under the L1 metric."""
    return fea.radius_pairs_manhattan(_points(spark, root))


def pair_features(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Store the pair table of a run date by week and date, replacing only that date, and read it back."""
    pairs = fea.pair_features(_pairs(spark, root), run_date)
    out = job_root(spark, "pair_features", root)
    hist.write_run(pairs, out, run_date)
    return hist.read_run(spark, out, run_date).select(*pairs.columns)


def neighbor_summary(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Per lower-ID customer and own event type: neighbour count, mean and least distance."""
    return fea.neighbor_summary(_pairs(spark, root), run_date)


def neighbor_summary_symmetric(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and own event type, with every pair credited to both members."""
    return fea.neighbor_summary_symmetric(_pairs(spark, root))


def events_within_radius(spark: SparkSession, root: str) -> DataFrame:
    """For every clean customer, labelled neighbours within 50 m by their event type."""
    return fea.events_within_radius(_clean(spark, root), _sets(spark, root))


def pair_volume_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Naive and grid candidate pair counts and the fullest cell, before joining."""
    return spa.pair_volume_estimate(_points(spark, root))


def nearest_labelled_neighbor(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled customer's closest labelled neighbour within 50 m."""
    pairs, counts = fea.close_pairs(_points(spark, root), 1)
    nearest = fea.nearest_labelled_neighbor(pairs).drop("neighbours")
    return nearest.join(counts, "customer_id")


def top3_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """Each labelled customer's three closest labelled neighbours within 50 m."""
    return fea.top_neighbors(fea.close_pairs(_points(spark, root), 3)[0], 3)


def hot_cells_topk(spark: SparkSession, root: str) -> DataFrame:
    """The 20 grid cells holding the most clean customers."""
    return spa.hot_cells_topk(_clean(spark, root))


def cell_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers and rows per delivery day and 50 m grid cell."""
    return spa.cell_occupancy(cln.valid_geo(_geo(spark, root)))


def event_colocation(spark: SparkSession, root: str) -> DataFrame:
    """How often each pair of event types meets within 50 m."""
    return fea.event_colocation(_pairs(spark, root))


def pairs_by_distance_band(spark: SparkSession, root: str) -> DataFrame:
    """Pair distances in 10 m bands per commune of the lower-ID customer."""
    return fea.pairs_by_distance_band(_pairs(spark, root))


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile pair distance per commune."""
    return act.approx_distance_quantiles(_pairs(spark, root))


def pair_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Days on which each pair of labelled customers was within 50 m."""
    return jobs.pair_persistence(_geo(spark, root), _labels(spark, root))


def proximity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected groups of labelled customers linked by pairs within 50 m."""
    from nearfield.operators.clusters import point_clusters

    return point_clusters(_points(spark, root), checkpoint_root=work_root(spark))


# --- profiling ------------------------------------------------------------


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row count and column types of every raw input table."""
    return prof.table_shape({t: tab.read_table(spark, root, t) for t in tab.RAW_TABLES})


def surplus_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows beyond one per customer ID in each raw input."""
    return prof.surplus_rows(_geo(spark, root), tab.GEO).unionByName(
        prof.surplus_rows(_labels(spark, root), tab.LABELS)
    )


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULLs per column of the raw location and label tables."""
    return prof.null_counts(_geo(spark, root), tab.GEO).unionByName(
        prof.null_counts(_labels(spark, root), tab.LABELS)
    )


def coordinate_extent(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest raw easting and northing."""
    return prof.coordinate_extent(_geo(spark, root))


def out_of_range_count(spark: SparkSession, root: str) -> DataFrame:
    """Raw location rows with a coordinate outside the valid bounds."""
    return prof.out_of_range_count(_geo(spark, root))


def event_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Raw label rows per event value, NULL included."""
    return prof.event_distribution(_labels(spark, root))


def geo_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality profile of the raw location table."""
    return prof.geo_profile(_geo(spark, root))


def label_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality profile of the raw label table."""
    return prof.label_profile(_labels(spark, root))


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, extremes, mean and sample deviation of each raw coordinate."""
    return prof.numeric_summary(_geo(spark, root))


def duplicated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Customer IDs found on more than one row, per raw input."""
    return prof.duplicated_keys(_geo(spark, root), tab.GEO).unionByName(
        prof.duplicated_keys(_labels(spark, root), tab.LABELS)
    )


def key_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customer IDs in the location table, the label table, and both."""
    return prof.key_overlap(_geo(spark, root), _labels(spark, root))


def daily_profile_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery day: rows, NULL IDs, out-of-range, surplus and late rows."""
    return prof.daily_profile_trend(_geo(spark, root))


# --- deliveries and history ----------------------------------------------


def late_arrival_check(spark: SparkSession, root: str) -> DataFrame:
    """Per source and calendar day: first landing, file count and on-time status."""
    return qual.late_arrival_check(tab.read_landings(spark, root))


def manifest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Claimed against delivered rows for every landed file."""
    return qual.manifest_reconciliation(
        tab.read_landings(spark, root), _geo(spark, root), _labels(spark, root)
    )


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """File paths delivered more than once and the rows their repeats added."""
    return qual.redelivered_files(
        tab.read_landings(spark, root), _geo(spark, root), _labels(spark, root)
    )


def weekly_history_read(spark: SparkSession, root: str, week: str = HISTORY_WEEK) -> DataFrame:
    """Stored summary rows of one ISO week, labelled with it."""
    return hist.weekly_history_read(tab.read_history(spark, root), week)


def snapshot_as_of(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The latest stored summary run on or before a date."""
    return hist.snapshot_as_of(tab.read_history(spark, root), as_of)


# --- activity -------------------------------------------------------------


def customer_movement(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: days seen and the move from first to latest position."""
    return act.customer_movement(_geo(spark, root))


def customer_activity_days(spark: SparkSession, root: str) -> DataFrame:
    """How many customers were seen on exactly n delivery days."""
    return act.customer_activity_days(cln.valid_geo(_geo(spark, root)))


def weekly_commune_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly distinct customers per commune and the change from the week before."""
    return act.weekly_commune_trend(cln.valid_geo(_geo(spark, root)))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each week's customers seen again the next week."""
    return act.weekly_retention(cln.valid_geo(_geo(spark, root)))


def label_geo_day_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Per day: labelled customers and how many also had a valid location."""
    return act.label_geo_day_alignment(_labels(spark, root), _geo(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct customers per day and commune, with exact rows."""
    return act.approx_distinct_customers(_geo(spark, root))


# --- jobs -----------------------------------------------------------------


def proximity_job(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """The daily job: profile, clean, pair and publish pairs and summary for a run date."""
    out = job_root(spark, "proximity_job", root)
    return jobs.proximity_job(_geo(spark, root), _labels(spark, root), run_date, out)


def evolving_history(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """The stored summary history and a new daily run as one table; columns that a run lacks are NULL."""
    new = proximity_job(spark, root, run_date)
    stored = tab.read_history(spark, root)
    return stored.unionByName(new, allowMissingColumns=True).select(*stored.columns)


def radius_pairs_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Labelled pairs within 50 m on each delivery day of both feeds, stored by week and day."""
    pairs = jobs.daily_pairs(*_both_feeds(spark, root))
    return jobs.store_daily_pairs(pairs, job_root(spark, "radius_pairs_by_day", root))


def clustered_pair_store(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Publish a run's pair table clustered by grid cell."""
    return _stored_pairs(spark, root, run_date).drop(*jobs.NEARBY_POSITION)


def _stored_pairs(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    out = job_root(spark, "clustered_pair_store", root)
    return jobs.clustered_pair_store(_geo(spark, root), _labels(spark, root), run_date, out)


def area_pair_lookup(
    spark: SparkSession,
    root: str,
    min_east: float | None = None,
    max_east: float | None = None,
    min_north: float | None = None,
    max_north: float | None = None,
) -> DataFrame:
    """All pairs with a customer in a rectangle of the map, from the stored pair table.

    A side that isn't given is the middle half's of the stored pairs' extent.
    """
    pairs = _stored_pairs(spark, root)
    extent = pairs.agg(F.min("east_m"), F.max("east_m"), F.min("north_m"), F.max("north_m")).first()
    west, east, south, north = (v or 0.0 for v in extent)
    sides = (west + (east - west) / 4, east - (east - west) / 4, south + (north - south) / 4, north - (north - south) / 4)
    given = (min_east, max_east, min_north, max_north)
    return jobs.area_pairs(pairs, *(s if g is None else g for s, g in zip(sides, given)))


def customer_pair_lookup(spark: SparkSession, root: str, customer_ids: Sequence[str] | None = None) -> DataFrame:
    """All neighbours of a campaign's customers in the stored pair table.

    Without a list, the campaign is the 20 customers with most neighbours.
    """
    pairs = clustered_pair_store(spark, root)
    if customer_ids is None:
        sides = pairs.select(F.explode(F.array("customer_id", "nearby_customer_id")).alias("ID"))
        most = sides.groupBy("ID").count().orderBy(F.desc("count"), "ID").limit(20)
        customer_ids = [r.ID for r in most.collect()]
    return jobs.customer_pairs(pairs, customer_ids)


def history_repair_job(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored summary history and set runs that disagree apart for review."""
    return jobs.history_repair_job(tab.read_history(spark, root), job_root(spark, "history_repair_job", root))


def new_source_job(spark: SparkSession, root: str) -> DataFrame:
    """Take in the event log: profile it, keep each event's first record and stage these by day."""
    order = ["ts", "user_id", "event_type", "value", "props"]
    return jobs.new_source_job(tab.read_table(spark, root, "events"), "event_id", order, "ts", job_root(spark, "new_source_job", root))


def commune_sql_report(spark: SparkSession, root: str) -> DataFrame:
    """Communes' event ranking, geographic deviation and event ratio, asked in SQL over the tables' views."""
    register_views(spark, root)
    return reports.commune_sql_report(spark)


def backfill_job(
    spark: SparkSession, root: str, start: str = BACKFILL_START, end: str = BACKFILL_END
) -> DataFrame:
    """Recompute pairs and summaries for every day of a range, each from its own rows."""
    out = job_root(spark, "backfill_job", root)
    return jobs.backfill_job(_geo(spark, root), _labels(spark, root), start, end, out)


def weekly_upsert_job(spark: SparkSession, root: str, run_date: str = UPSERT_RUN_DATE) -> DataFrame:
    """Merge one day's summary into the stored history and publish its week."""
    out = job_root(spark, "weekly_upsert_job", root)
    return jobs.weekly_upsert_job(
        tab.read_history(spark, root), _geo(spark, root), _labels(spark, root), run_date, out
    )


def quality_gate_job(spark: SparkSession, root: str, run_date: str = RUN_DATE) -> DataFrame:
    """Check both raw inputs against limits and publish only when none is breached."""
    out = job_root(spark, "quality_gate_job", root)
    return jobs.quality_gate_job(_geo(spark, root), _labels(spark, root), run_date, out)


def daily_staging_job(spark: SparkSession, root: str, as_of: str = STAGING_AS_OF) -> DataFrame:
    """Stage the last 30 delivery days, each cleaned on its own rows."""
    out = job_root(spark, "daily_staging_job", root)
    return jobs.daily_staging_job(_geo(spark, root), _labels(spark, root), as_of, out)


def curated_summary_job(spark: SparkSession, root: str, since: str = CURATED_SINCE) -> DataFrame:
    """Publish customers and proximity events per commune and event type."""
    out = job_root(spark, "curated_summary_job", root)
    return jobs.curated_summary_job(tab.read_history(spark, root), since, out)


def daily_release_job(spark: SparkSession, root: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Release each delivery day of both feeds in order, or hold it back with an alert."""
    return rel.daily_release_job(*_both_feeds(spark, root), start, end, job_root(spark, "daily_release_job", root))


def late_data_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the daily summaries of what landed on time, then restate the days that late files change."""
    feeds, out = _both_feeds(spark, root), job_root(spark, "late_data_restatement_job", root)
    rel.publish_on_time(*feeds, out)
    return rel.restate_late_days(*feeds, out)


def joint_publish_job(spark: SparkSession, root: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Publish each day's profile, pairs and summary of both feeds together."""
    return rel.joint_publish_job(*_both_feeds(spark, root), start, end, job_root(spark, "joint_publish_job", root))


def incremental_pairs_job(spark: SparkSession, root: str, start: str = BACKFILL_START, end: str = BACKFILL_END) -> DataFrame:
    """Keep one pair table of both feeds' last seven days up to date, and report each day's changes."""
    return inc.incremental_pairs_job(*_both_feeds(spark, root), start, end, job_root(spark, "incremental_pairs_job", root))


# --- streams --------------------------------------------------------------


def stream_raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate streamed location rows; stage accepted ones, quarantine the rest."""
    from nearfield.streaming import jobs as st

    return st.stream_raw_ingest(spark, root, job_root(spark, "stream_raw_ingest", root))


def stream_daily_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running per-day volume and defect counts from the location stream."""
    from nearfield.streaming import jobs as st

    return st.stream_daily_quality_counts(
        spark, root, job_root(spark, "stream_daily_quality_counts", root)
    )


def stream_late_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Route streamed rows that land after the cutoff into a late table."""
    from nearfield.streaming import jobs as st

    return st.stream_late_row_quarantine(
        spark, root, job_root(spark, "stream_late_row_quarantine", root)
    )


def stream_label_sets(spark: SparkSession, root: str) -> DataFrame:
    """Event sets per customer maintained from the label stream."""
    from nearfield.streaming import jobs as st

    return st.stream_label_sets(spark, root, job_root(spark, "stream_label_sets", root))


def stream_proximity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-day neighbour summary kept up to date from the location and label streams."""
    from nearfield.streaming import jobs as st

    return st.stream_proximity_summary(spark, root, job_root(spark, "stream_proximity_summary", root)).select(*jobs.SUMMARY_COLUMNS)


def stream_commune_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct located customers per commune and day from the stream."""
    from nearfield.streaming import jobs as st

    return st.stream_commune_daily_customers(
        spark, root, job_root(spark, "stream_commune_daily_customers", root)
    )


def stream_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """First landing and cutoff status per source and day from the arrival stream."""
    from nearfield.streaming import jobs as st

    return st.stream_file_arrivals(spark, root, job_root(spark, "stream_file_arrivals", root))


# --- campaigns ------------------------------------------------------------


def customer_week_features(spark: SparkSession, root: str) -> DataFrame:
    """Features of every located customer and week, with next week's type 1 event as target, stored by week."""
    from nearfield.operators import campaigns

    features = campaigns.customer_week_features(*_both_feeds(spark, root))
    return rel.store_weeks(features, job_root(spark, "customer_week_features", root))


def campaign_score_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How many coming type 1 events each tenth of a week's customers held, ordered by a score from earlier weeks."""
    from nearfield.operators import campaigns

    return campaigns.score_deciles(campaigns.score_weeks(customer_week_features(spark, root)))


# --- models ---------------------------------------------------------------


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """K-means segments of customers over proximity features."""
    from nearfield.operators import models

    return models.customer_segments(models.proximity_features(_clean(spark, root), _sets(spark, root)))


def customer_segments_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and mean features of each customer segment."""
    from nearfield.operators import models

    sets = _sets(spark, root)
    features = spa.durable(models.proximity_features(_clean(spark, root), sets))
    return models.segment_profile(features, sets, models.customer_segments(features))


def event_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of a type 1 event per labelled customer from proximity features."""
    from nearfield.operators import models

    sets = _sets(spark, root)
    return models.event_propensity(models.proximity_features(_clean(spark, root), sets), sets)
