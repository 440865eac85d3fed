import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from martworks.plans import delivery
from tests.helpers import rows


def test_courier_pay_tier_bounds(spark):
    df = spark.createDataFrame([(Decimal("3.99"),), (Decimal("4"),), (Decimal("4.5"),), (Decimal("4.9"),), (None,)],
                               "r decimal(10,2)")
    total = F.lit(Decimal("1000")).cast("decimal(14,2)")
    got = [r[0] for r in df.select(delivery.courier_pay(F.col("r"), total)).collect()]
    assert [None if g is None else float(g) for g in got] == [100.0, 150.0, 175.0, 200.0, None]


def _entity(spark, rows_):
    return spark.createDataFrame(rows_, "id long, collection string, object_id string, object_value string, "
                                        "update_ts timestamp_ntz")


def test_restaurant_versions_and_reapply(spark):
    # Made-up restaurant documents, one deliberately truncated.
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    docs = _entity(spark, [(1, "restaurants", "r1", json.dumps({"_id": "r1", "name": "A", "menu": []}), t[0]),
                           (2, "restaurants", "r1", json.dumps({"_id": "r1", "name": "B", "menu": []}), t[1]),
                           (3, "restaurants", "r1", '{"_id": "r1", "name": ', t[2]),
                           (4, "restaurants", "r1", json.dumps({"_id": "r1", "name": "A", "menu": []}), t[3])])
    v1 = delivery.dim_restaurants_scd2(docs)
    assert [(r.restaurant_name, r.active_from) for r in v1.orderBy("active_from").collect()] == [
        ("A", t[0]), ("B", t[1]), ("A", t[3])]
    v2 = delivery.dim_restaurants_scd2(docs, v1)
    assert rows(v2) == rows(v1)


def test_delivery_violations(spark):
    # Made-up courier API rows breaking one rule each, and one truncated document.
    dd = spark.createDataFrame([
        (1, "o1", json.dumps({"order_id": "o1", "delivery_id": "d1", "courier_id": "c1", "order_ts": "2024-01-01 10:00:00.000000",
                              "delivery_ts": "2024-01-01 11:00:00.000000", "rate": 6, "sum": 10.0, "tip_sum": -1})),
        (2, "o2", json.dumps({"order_id": "o2", "delivery_id": "d1", "courier_id": "zz", "order_ts": None,
                              "delivery_ts": "2024-01-01 11:00:00.000000", "rate": None, "sum": 5.0, "tip_sum": 0})),
        (3, "o3", '{"order_id": "o3", '),
    ], "id long, object_id string, object_value string")
    ent = _entity(spark, [(1, "couriers", "c1", '{"_id": "c1", "name": "X"}', None)])
    got = {(r.id, r.rule) for r in delivery.delivery_violations(dd, ent).collect()}
    assert got == {(1, "check_rate"), (1, "check_tip_sum"), (1, "unique_delivery_id"), (2, "unique_delivery_id"),
                   (2, "not_null_order_ts"), (2, "fk_courier"), (3, "parse")}
