"""Small helpers shared by the tests."""


def rows(df, order=None):
    """Collected rows as plain tuples, sorted for comparison."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r)) if order is None else out


def norm(v):
    """Engine-neutral value for multiset comparison."""
    import datetime as dt
    import decimal
    import math

    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    return v


def duckdb_rows(folder: str, sql: str):
    import glob
    import os

    import duckdb

    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def same_multiset(spark_df, folder: str, sql: str) -> tuple[bool, str]:
    from collections import Counter

    cols, drows = duckdb_rows(folder, sql)
    if [c.lower() for c in spark_df.columns] != [c.lower() for c in cols]:
        return False, f"columns {spark_df.columns} vs {cols}"
    a = Counter(tuple(norm(v) for v in r) for r in spark_df.collect())
    b = Counter(tuple(norm(v) for v in r) for r in drows)
    return a == b, f"spark-only {list((a - b).elements())[:2]} duck-only {list((b - a).elements())[:2]}"
