"""A small hand-checkable location and label set, built in the test session.

All IDs, communes and coordinates are made up for the tests.
"""

import datetime as dt

from pyspark.sql import types as T

from nearfield.sources.tables import GEO_SCHEMA, LABEL_SCHEMA

DAY = dt.date(2025, 3, 3)
BASE = dt.datetime(2025, 3, 4, 1, 0, 0)

# ID, comuna, latitud (easting), longitud (northing); rows in arrival order.
GEO_ROWS = [
    ("A", "N", 350000.0, 6300000.0),  # both types; on a cell corner
    ("B", "N", 350030.0, 6300040.0),  # exactly 50 m from A
    ("C", "S", 350000.0, 6300050.25),  # just out of A's reach
    ("D", "N", 350000.0, 6300000.0),  # same position as A
    ("E", "S", 349999.0, 6299999.0),  # diagonal cell, other commune
    ("E", "S", 380000.0, 6300000.0),  # later duplicate, loses
    ("F", "S", 360000.0, 6300000.0),  # isolated
    ("G", "N", 350010.0, 6300000.0),  # near A, no usable label
    ("H", "N", 34405839.0, 6300000.0),  # out of bounds
    ("I", None, 370000.0, 6300000.0),  # NULL commune survives
    ("J", "W", 370003.0, 6300004.0),  # only ever the higher ID
    ("K", "S", None, 6300000.0),  # NULL coordinate
    (None, "N", 350001.0, 6300001.0),  # NULL ID
]

LABEL_ROWS = [
    ("A", 1), ("A", 2), ("B", 2), ("B", 2), ("C", 2), ("D", 1), ("E", 2), ("F", 1),
    ("G", None), ("H", 1), ("I", 2), ("J", 2), (None, 2), ("Z", 2),
]


def geo_df(spark, rows=GEO_ROWS, day=DAY):
    data = [
        (i, c, x, y, day, BASE + dt.timedelta(seconds=n), 1)
        for n, (i, c, x, y) in enumerate(rows)
    ]
    return spark.createDataFrame(data, GEO_SCHEMA)


def labels_df(spark, rows=LABEL_ROWS, day=DAY):
    data = [(i, e, day, BASE + dt.timedelta(seconds=n), 2) for n, (i, e) in enumerate(rows)]
    return spark.createDataFrame(data, LABEL_SCHEMA)


POINT_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("comuna", T.StringType()),
        T.StructField("east", T.DoubleType()),
        T.StructField("north", T.DoubleType()),
        T.StructField("events", T.ArrayType(T.IntegerType())),
    ]
)
