import hashlib
import math
import uuid

from pyspark.sql import functions as F

from martworks.functions import money
from martworks.functions.geo import haversine_km, parse_decimal_comma
from martworks.functions.keys import hash_key, uuid3, uuid3_key
from martworks.functions.text import lpad_keep, null_tokens, regex_group


def test_uuid3_matches_python(spark):
    names = ["Пицца", "Напитки", "a/b", "", "x" * 300]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "n string")
    got = dict(df.select("n", uuid3("n").alias("u")).collect())
    for n in names:
        assert got[n] == str(uuid.uuid3(uuid.NAMESPACE_X500, n))
    assert got[None] is None


def test_uuid3_key_joins_parts_with_slash(spark):
    df = spark.createDataFrame([("p1", "c1")], "a string, b string")
    assert df.select(uuid3_key("a", "b")).first()[0] == str(uuid.uuid3(uuid.NAMESPACE_X500, "p1/c1"))


def test_hash_key_is_md5_prefix_of_delimited_parts(spark):
    df = spark.createDataFrame([(1, "x"), (None, "x")], "a long, b string")
    got = [r[0] for r in df.select(hash_key("a", "b")).collect()]
    want = [int(hashlib.md5("1\x1fx".encode()).hexdigest()[:15], 16),
            int(hashlib.md5("\x00\x1fx".encode()).hexdigest()[:15], 16)]
    assert got == want
    assert got[0] != got[1]


def test_haversine_against_python(spark):
    pts = [(0.0, 0.0, 0.0, 1.0), (-33.86, 151.2, 51.5, -0.12), (10.0, 179.99, 10.0, -179.99), (90.0, 0.0, 89.99, 180.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    for (la1, lo1, la2, lo2), g in zip(pts, got):
        p1, p2 = math.radians(la1), math.radians(la2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
        want = 2 * 6371 * math.atan2(math.sqrt(h), math.sqrt(1 - h))
        assert abs(g - want) < 1e-9


def test_decimal_comma_and_text_helpers(spark):
    df = spark.createDataFrame([("-33,8612", "  null ", "ab", "7")], "a string, b string, c string, d string")
    r = df.select(parse_decimal_comma("a"), null_tokens("b"), regex_group("c", r"(z)"), lpad_keep("d", 3),
                  lpad_keep(F.lit("12345"), 3)).first()
    assert r[0] == -33.8612 and r[1] is None and r[2] is None and r[3] == "007" and r[4] == "12345"


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("2.345",), ("-2.345",), ("2.344",)], "v string")
    got = [r[0] for r in df.select(money(F.col("v").cast("decimal(10,3)"))).collect()]
    assert [str(x) for x in got] == ["2.35", "-2.35", "2.34"]
