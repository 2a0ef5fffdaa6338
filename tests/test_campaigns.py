"""Weekly features, their backtest and positions in large groups, on rows made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from nearfield.operators import campaigns
from nearfield.operators.ranking import place_in_group

MONDAY = dt.date(2025, 3, 3)


@pytest.fixture(scope="module")
def feeds(spark):
    """Thirty customers in four weeks; those with an even number are labelled every week, with type 1 after type 1."""
    rng, geo, labels = random.Random(1), [], []
    for week in range(4):
        for i in range(30):
            day = MONDAY + dt.timedelta(days=7 * week + rng.randrange(7))
            at = dt.datetime.combine(day, dt.time(3), dt.timezone.utc)
            geo.append((f"c{i:02}", None if i % 7 else "k", 500_000.0 + rng.randrange(200), 6_000_000.0, day, at))
            if i % 2 == 0:
                labels.append((f"c{i:02}", 1 if i % 4 == 0 else 2, day, at))
    return (
        spark.createDataFrame(geo, "ID string, comuna string, latitud double, longitud double, load_date date, landed_at timestamp"),
        spark.createDataFrame(labels, "ID string, event int, load_date date, landed_at timestamp"),
    )


def test_features_depend_on_no_later_week(feeds):
    def rows(until):
        past = [t.where(F.col("load_date") < F.lit(until)) for t in feeds]
        return {(r.week_start, r.customer_id): (tuple(r)[2:-1], r.target) for r in campaigns.customer_week_features(*past).collect()}

    whole, early = rows(MONDAY + dt.timedelta(days=28)), rows(MONDAY + dt.timedelta(days=14))
    assert len(early) == 60 and all(whole[k][0] == features for k, (features, _) in early.items())
    second = MONDAY + dt.timedelta(days=7)
    assert {target for (week, _), (_, target) in early.items() if week == second} == {None}
    assert all(whole[(second, f"c{i:02}")][1] == (i % 4 == 0) for i in range(30))


def test_backtest_keeps_every_customer_and_ranks_them(feeds):
    scored = campaigns.score_weeks(campaigns.customer_week_features(*feeds))
    deciles = sorted(campaigns.score_deciles(scored).collect())
    assert [(r.week_start.day, r.decile, r.customers) for r in deciles] == [(d, i, 3) for d in (10, 17) for i in range(1, 11)]
    assert [r.positives for r in deciles[:3]] == [3, 3, 2] and sum(r.positives for r in deciles) == 16
    assert all(a.mean_score >= b.mean_score for a, b in zip(deciles, deciles[1:]) if a.week_start == b.week_start)
    few = scored.where("customer_id < 'c07' and week_start = date'2025-03-10'")
    assert sorted((r.decile, r.customers) for r in campaigns.score_deciles(few).collect()) == [(i, 1) for i in range(1, 8)]
    some = scored.where("customer_id < 'c23' and week_start = date'2025-03-10'")
    assert [r.customers for r in sorted(campaigns.score_deciles(some).collect())] == [3, 3, 3] + [2] * 7


def test_places_follow_the_order_in_every_group(spark):
    rows = [(g, v % 5) for g in ("a", None, "b") for v in range(40)] + [("only", 1)]
    placed = place_in_group(spark.createDataFrame(rows, "g string, v int").repartition(7), "g", [F.col("v").desc()]).collect()
    for group in ("a", None, "b", "only"):
        mine = sorted((r.place, r.v, r.size) for r in placed if r.g == group)
        assert [p for p, _, _ in mine] == list(range(len(mine))) and {s for _, _, s in mine} == {len(mine)}
        assert [v for _, v, _ in mine] == sorted((v for _, v, _ in mine), reverse=True)
