import math
import random

from pyspark.sql import functions as F

from martworks.functions.geo import EARTH_RADIUS_KM
from martworks.operators.geo import nearby_pairs, nearest_point
from tests.helpers import rows


def _hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    h = min(max(h, 0.0), 1.0)
    return 2 * EARTH_RADIUS_KM * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_nearest_point_ties_and_nulls(spark):
    # Two made-up cities due north and south of the same point.
    pts = spark.createDataFrame([(2, "2", "North", -30.0, 150.5), (1, "1", "South", -31.0, 150.5),
                                 (3, "3", "Far", 10.0, 10.0)], "order_key long, id string, name string, lat double, lon double")
    ev = spark.createDataFrame([(1, -30.5, 150.5), (2, None, 150.0), (3, 9.9, 10.1), (3, 9.9, 10.1)],
                               "e int, lat double, lon double")
    got = rows(nearest_point(ev, pts).select("e", "city_id", "city"))
    assert got == [(1, "1", "South"), (2, None, None), (3, "3", "Far"), (3, "3", "Far")]


def test_nearby_pairs_equals_brute_force(spark):
    rnd = random.Random(7)
    centres = [(55.75, 37.6), (-33.86, 151.2), (0.0, 179.999), (0.0, -179.999), (89.999, 10.0), (89.999, -170.0)]
    data = []
    for i in range(240):
        la, lo = centres[i % len(centres)]
        la = max(-90.0, min(90.0, la + rnd.uniform(-0.01, 0.01)))
        lo = lo + rnd.uniform(-0.01, 0.01)
        lo = (lo + 180) % 360 - 180
        data.append((i, i % 3, la, lo))
    df = spark.createDataFrame(data, "id long, k int, lat double, lon double")
    got = {(r.left_id, r.right_id) for r in nearby_pairs(df, "k", "id", 1.0).collect()}
    want = {(a[0], b[0]) for a in data for b in data
            if a[1] == b[1] and a[0] < b[0] and _hav(a[2], a[3], b[2], b[3]) <= 1.0}
    assert want, "the fixture must contain close pairs"
    assert got == want


def test_dates_run_alone_in_any_order(spark, data_dir, tmp_path):
    import datetime as dt

    from martworks.plans import geo
    from martworks.sources.files import read_parquet, write_partitioned
    from martworks.sources.store import TableStore
    from tests.helpers import rows

    days = [dt.date(2024, 3, d) for d in (1, 2)]
    cities = spark.read.parquet(f"{data_dir}/odd/geo_cities.parquet")
    events = spark.read.parquet(f"{data_dir}/odd/geo_events.parquet").filter(F.col("date").isin(days))
    lake = f"file://{tmp_path}/lake"
    write_partitioned(events, lake)
    plan = read_parquet(spark, lake, days[:1])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan or "PartitionFilters: [(date" in plan
    shown = lambda marts: {name: sorted(map(str, rows(df))) for name, df in marts.items()}
    together, apart = (TableStore(spark, f"file://{tmp_path}/{name}") for name in "ab")
    once = shown(geo.run_dates(together, lake, cities, days))
    for day in (days[1], days[0], days[1]):
        marts = geo.run_dates(apart, lake, cities, [day])
    assert shown(marts) == once and once["users"]
    write_partitioned(events.limit(0), lake, date=str(days[0]))
    marts = geo.run_dates(apart, lake, cities, days[:1])
    assert {r[0] for r in marts["users"].select("date").distinct().collect()} == {days[1]}
