"""Proximity features per customer, customer segments and an event propensity model.

Features come from the exact two-table radius join (every clean customer
against the labelled points), so they grow with the data like every other
operator; the models are Spark ML estimators trained on executors.

Features of a customer:
  * ``near_type1`` / ``near_type2``: labelled neighbours within the radius
    whose event set holds type 1 / type 2 (the customer's own labels never
    count);
  * ``near_labelled``: labelled neighbours in all;
  * ``mean_distance``: their mean distance, the radius when there are none;
  * ``commune_customers``: clean customers in the customer's commune (0 for
    a NULL commune), a density measure.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearfield.functions import DEFAULT_RADIUS
from nearfield.operators.features import labelled_points
from nearfield.operators.spatial import durable, radius_join

FEATURES = ("near_type1", "near_type2", "near_labelled", "mean_distance", "commune_customers")


def proximity_features(
    clean: DataFrame, sets: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """One row per clean customer with the proximity features above.

    The clean customers are made durable once; the labelled points and both
    sides of the join derive from them.
    """
    clean = durable(clean.select("ID", "comuna", "east", "north"))
    points = labelled_points(clean, sets)
    j = radius_join(
        clean.select("ID", "east", "north"),
        points.select("ID", "east", "north", "events"),
        radius=radius,
        right_carry=("events",),
        probe="right",
    )
    near = j.groupBy(F.col("id_a").alias("ID")).agg(
        F.count_if(F.array_contains("events_b", 1)).alias("near_type1"),
        F.count_if(F.array_contains("events_b", 2)).alias("near_type2"),
        F.count(F.lit(1)).alias("near_labelled"),
        F.avg("distance").alias("mean_distance"),
    )
    density = (
        clean.where(F.col("comuna").isNotNull())
        .groupBy("comuna")
        .agg(F.count(F.lit(1)).alias("commune_customers"))
    )
    base = clean.select("ID", "comuna").join(density, "comuna", "left").join(near, "ID", "left")
    return base.select(
        "ID",
        "comuna",
        F.coalesce("near_type1", F.lit(0)).cast("double").alias("near_type1"),
        F.coalesce("near_type2", F.lit(0)).cast("double").alias("near_type2"),
        F.coalesce("near_labelled", F.lit(0)).cast("double").alias("near_labelled"),
        F.coalesce("mean_distance", F.lit(float(radius))).alias("mean_distance"),
        F.coalesce("commune_customers", F.lit(0)).cast("double").alias("commune_customers"),
    )


def customer_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments of customers over standardised proximity features.

    Returns each customer's segment, its distance to the segment centre in
    standardised units, and the raw features that describe the segment.
    """
    # fitting reads the features several times (scaler, k-means passes, scoring)
    features = durable(features)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    scored = model.transform(features)
    centres = model.stages[-1].clusterCenters()
    centre_rows = [(i, [float(v) for v in c]) for i, c in enumerate(centres)]
    spark = features.sparkSession
    cdf = spark.createDataFrame(centre_rows, "segment int, centre array<double>")
    with_c = scored.join(F.broadcast(cdf), "segment")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    return with_c.select(
        F.col("ID").alias("customer_id"),
        F.col("segment").cast("int").alias("segment"),
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v)).alias("centre_distance"),
        *FEATURES,
    )


def segment_profile(features: DataFrame, sets: DataFrame, segments: DataFrame) -> DataFrame:
    """Size and mean features of each segment, to name the segments for campaigns.

    Customers without a segment share the row whose segment is NULL. Mean
    distance is over all pairs of a customer and a labelled neighbour; the
    customers of a NULL commune count as one commune.
    """
    density = features.groupBy(F.col("comuna").alias("_comuna")).agg(F.count(F.lit(1)).alias("_density"))
    rows = (
        features.join(density, F.col("comuna").eqNullSafe(F.col("_comuna")))
        .join(sets.select("ID", "events"), "ID", "left")
        .join(segments.select(F.col("customer_id").alias("ID"), "segment"), "ID", "left")
    )

    def share(event: int) -> Column:
        return F.avg(F.coalesce(F.array_contains("events", event), F.lit(False)).cast("double"))

    return rows.groupBy(F.col("segment").cast("string").alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("near_labelled").alias("mean_neighbours"),
        F.try_divide(F.sum(F.col("near_labelled") * F.col("mean_distance")), F.sum("near_labelled")).alias("mean_distance_m"),
        share(1).alias("type1_share"),
        share(2).alias("type2_share"),
        F.avg("_density").alias("mean_commune_customers"),
    )


def event_propensity(features: DataFrame, sets: DataFrame, test_share: float = 0.2) -> DataFrame:
    """Logistic regression of 'has a type 1 event' on proximity features.

    Labelled customers are split into train and test by a hash of the ID
    (stable across runs); the model is fit on train. Every customer is
    scored: those without labels, whom a campaign looks for, have the split
    'unlabelled' and a NULL ``has_type1``. The held-out area under the ROC
    curve is on every row.
    """
    data = durable(features.join(sets.select("ID", "events"), "ID", "left").select(
        "ID",
        *FEATURES,
        F.array_contains("events", 1).cast("double").alias("label"),
        F.when(F.col("events").isNull(), F.lit("unlabelled")).when(
            F.pmod(F.xxhash64("ID"), F.lit(1000)) < int(test_share * 1000), F.lit("test")
        ).otherwise(F.lit("train")).alias("split"),
    ))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, scaler, lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).withColumn(
        "score", vector_to_array("probability")[1]
    )
    test = scored.where(F.col("split") == "test")
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
        ).evaluate(test)
    return scored.select(
        F.col("ID").alias("customer_id"),
        "split",
        F.col("label").cast("int").alias("has_type1"),
        "score",
        F.lit(auc).cast("double").alias("test_auc"),
    )
