"""Readers for the raw input tables and the stored history.

Each raw table is one Parquet dataset under a root folder, named after the
table. Reads are lazy: column pruning and filters written downstream reach
the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEO = "geo_records"
LABELS = "label_records"
LANDINGS = "landings"
HISTORY = "summary_history"
BOXES = "commune_boxes"

RAW_TABLES = (GEO, LABELS, LANDINGS, HISTORY, BOXES)

# Expected types of the key fields of the two raw inputs.
GEO_KEY_TYPES = {
    "ID": T.StringType(),
    "comuna": T.StringType(),
    "latitud": T.DoubleType(),
    "longitud": T.DoubleType(),
}
LABEL_KEY_TYPES = {"ID": T.StringType(), "event": T.IntegerType()}

GEO_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("comuna", T.StringType()),
        T.StructField("latitud", T.DoubleType()),
        T.StructField("longitud", T.DoubleType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_id", T.LongType()),
    ]
)

LABEL_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("event", T.IntegerType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_id", T.LongType()),
    ]
)

LANDINGS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("comuna", T.StringType()),
        T.StructField("event_type", T.IntegerType()),
        T.StructField("nearby_count", T.LongType()),
        T.StructField("avg_distance_m", T.DoubleType()),
        T.StructField("min_distance_m", T.DoubleType()),
        T.StructField("max_distance_m", T.DoubleType()),
        T.StructField("processing_date", T.DateType()),
        T.StructField("week_start", T.DateType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table as stored; the schema comes from the Parquet footers."""
    return spark.read.parquet(table_path(root, name))


def read_geo(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GEO)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LABELS)


def read_landings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDINGS)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, HISTORY)


def read_boxes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BOXES)
