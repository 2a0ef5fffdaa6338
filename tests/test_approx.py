"""Approximate queries stay within their stated error against exact answers."""

import pytest
from pyspark.sql import functions as F

from nearfield.plans import catalog
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_bound(spark, folder):
    root = str(data_dir() / folder)
    est = catalog.approx_distinct_customers(spark, root)
    geo = spark.read.parquet(f"{root}/geo_records.parquet").where(F.col("ID").isNotNull())
    exact = geo.groupBy("load_date", "comuna").agg(
        F.count_distinct("ID").alias("x"), F.count(F.lit(1)).alias("n")
    )
    j = est.join(exact, (est.load_date == exact.load_date) & est.comuna.eqNullSafe(exact.comuna))
    assert j.count() == est.count() == exact.count()
    err = F.abs(F.col("estimated_customers") - F.col("x"))
    ok = ((F.col("x") < 40) & (err <= 2)) | (err <= 0.05 * F.col("x"))
    assert j.where(~ok | (F.col("rows") != F.col("n"))).count() == 0


def test_distance_quantiles_within_rank_bound(spark):
    root = str(data_dir() / "sf0.01")
    got = catalog.approx_distance_quantiles(spark, root).collect()
    pairs = catalog.radius_pairs(spark, root).select("comuna", "distance_m").collect()
    by = {}
    for r in pairs:
        by.setdefault(r.comuna, []).append(r.distance_m)
    assert {r.comuna for r in got} == set(by)
    for r in got:
        values = sorted(by[r.comuna])
        n = len(values)
        assert r.pair_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.comuna, q, v)
            assert any(abs(k / n - q) <= 0.01 + 1 / n for k in ranks), (r.comuna, q, v)
