"""Weekly customer features, and how well scores from them would have picked a campaign's customers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.functions import DEFAULT_RADIUS, in_bounds, monday_on_or_before
from nearfield.operators.cleaning import first_record_key
from nearfield.operators.ranking import place_in_group
from nearfield.operators.spatial import durable, radius_join

DECILES = 10
TARGET_EVENT = 1


def customer_week_features(geo: DataFrame, labels: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """One row per week and located customer: features of that week, and next week's type 1 event as target.

    Position and commune are the first valid record's of the week, the events
    those labelled that week. Neighbours are the week's other customers with
    labels, within ``radius``. The target is null from the last week that has
    labels on, as what follows isn't known.
    """
    week = monday_on_or_before("load_date").alias("week_start")
    valid = geo.where(in_bounds("latitud", "longitud") & F.col("ID").isNotNull())
    first = F.struct(first_record_key().alias("o"), "comuna", F.col("latitud").alias("east"), F.col("longitud").alias("north"))
    weekday = F.element_at(F.array(*[F.lit(1 << i) for i in range(7)]), F.weekday("load_date") + 1)
    customers = valid.groupBy(week, "ID").agg(F.min(first).alias("w"), F.bit_count(F.bit_or(weekday)).cast("bigint").alias("days_seen"))
    sets = labels.where(F.col("ID").isNotNull() & F.col("event").isNotNull()).groupBy(week, "ID").agg(F.array_sort(F.collect_set("event")).alias("events"))
    sets = durable(sets)
    points = durable(customers.join(sets, ["week_start", "ID"], "left").select("week_start", "ID", "w.comuna", "w.east", "w.north", "days_seen", "events"))

    near = radius_join(
        points.select("week_start", "ID", "east", "north"),
        points.where(F.col("events").isNotNull()).select("week_start", "ID", "east", "north", "events"),
        radius=radius,
        carry=(),
        right_carry=("events",),
        by=["week_start"],
        probe="right",
    )
    near = near.groupBy("week_start", F.col("id_a").alias("ID")).agg(
        F.count_if(F.array_contains("events_b", 1)).alias("type1_neighbours"),
        F.count_if(F.array_contains("events_b", 2)).alias("type2_neighbours"),
        F.min("distance").alias("nearest_m"),
    )
    coming = sets.where(F.array_contains("events", TARGET_EVENT)).select(F.date_sub("week_start", 7).alias("week_start"), "ID", F.lit(True).alias("_coming"))
    last: dt.date | None = sets.agg(F.max("week_start")).first()[0]
    known = F.col("week_start") < F.lit(last)
    rows = points.join(near, ["week_start", "ID"], "left").join(coming, ["week_start", "ID"], "left")
    return rows.select(
        "week_start",
        F.col("ID").alias("customer_id"),
        "comuna",
        "days_seen",
        F.coalesce("events", F.array().cast("array<int>")).alias("events"),
        F.coalesce("type1_neighbours", F.lit(0)).cast("bigint").alias("type1_neighbours"),
        F.coalesce("type2_neighbours", F.lit(0)).cast("bigint").alias("type2_neighbours"),
        "nearest_m",
        F.when(known, F.coalesce("_coming", F.lit(False))).alias("target"),
    )


def _model_inputs(radius: float) -> dict[str, Column]:
    """What the model sees of a customer's week."""
    own = {f"own_{e}": F.array_contains("events", e).cast("double") for e in (1, 2)}
    near = {f"near_{e}": F.log1p(F.col(f"type{e}_neighbours").cast("double")) for e in (1, 2)}
    return {
        **own,
        **near,
        "both": (F.array_contains("events", 1) & F.array_contains("events", 2)).cast("double"),
        "days": F.col("days_seen").cast("double"),
        "distance": F.coalesce("nearest_m", F.lit(float(radius))),
    }


def score_weeks(features: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Score each customer of a week for a coming type 1 event, by a model of the earlier weeks only.

    Weeks with a known target are scored, except the first. One model is fitted
    for each; if all earlier targets are equal, they are everyone's score.
    """
    inputs = _model_inputs(radius)
    known = durable(features.where(F.col("target").isNotNull()).withColumns(inputs).withColumn("label", F.col("target").cast("double")))
    weeks = sorted(r[0] for r in known.select("week_start").distinct().collect())
    scored = None
    for week in weeks[1:]:
        before, now = known.where(F.col("week_start") < F.lit(week)), known.where(F.col("week_start") == F.lit(week))
        low, high = before.agg(F.min("label"), F.max("label")).first()
        if low == high:
            rows = now.withColumn("score", F.lit(low))
        else:
            assembler = VectorAssembler(inputCols=list(inputs), outputCol="raw")
            scaler = StandardScaler(inputCol="raw", outputCol="scaled", withMean=True)
            model = LogisticRegression(featuresCol="scaled", labelCol="label", regParam=0.001, maxIter=50)
            fitted = Pipeline(stages=[assembler, scaler, model]).fit(before)
            rows = fitted.transform(now).withColumn("score", vector_to_array("probability")[1])
        rows = rows.select("week_start", "customer_id", "target", "score")
        scored = rows if scored is None else scored.unionByName(rows)
    if scored is None:
        return features.select("week_start", "customer_id", "target", F.lit(0.0).alias("score")).where("false")
    return scored


def score_deciles(scored: DataFrame) -> DataFrame:
    """Customers, positives and mean score of each tenth of a week's customers, highest scores first.

    Ties go by customer ID. Sizes differ by at most one, larger tenths first.
    """
    exact = scored.withColumn("score", F.col("score").cast("decimal(12,10)"))  # means of decimals keep their order
    placed = place_in_group(exact, "week_start", [F.col("score").desc(), "customer_id"])
    small, larger = F.floor(F.col("size") / DECILES), F.col("size") % DECILES
    in_larger = larger * (small + 1)
    decile = F.when(F.col("place") < in_larger, F.floor(F.col("place") / (small + 1))).otherwise(
        larger + F.floor((F.col("place") - in_larger) / F.greatest(small, F.lit(1)))
    )
    return placed.groupBy("week_start", (decile + 1).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("target").alias("positives"),
        F.avg("score").cast("double").alias("mean_score"),
    )
