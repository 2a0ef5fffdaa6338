import datetime as dt
import math

import duckdb

TABLES = ("geo_records", "label_records", "landings", "summary_history", "commune_boxes", "metro_geo_records", "metro_label_records", "events")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def rows(it):
    return sorted((tuple(norm(v) for v in r) for r in it), key=_key)


def duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con
