import re

from pyspark.sql import functions as F

from martworks.plans import plates

SAMPLES = ["А123ВС77", "А123ВС777", "АВ12345", "АВ123456", "1234АВ77", "А1234ВС", "АВ123С77", "ТАВ12345",
           "А123456", "1234А77", "123А77", "123CD456", "A123BC77", "А123ВС77\n", "", "١٢٣CD456", "123D4567"]


def _python_class(s):
    for label, pattern in plates.PLATE_PATTERNS:
        if re.fullmatch(pattern, s):
            return label
    return plates.UNKNOWN


def test_classify_plate_matches_python_fullmatch(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "p string")
    got = dict(df.select("p", plates.classify_plate(F.col("p"))).collect())
    assert got == {s: _python_class(s) for s in SAMPLES}


def test_foreign_symbols_and_confidence(spark):
    df = spark.createDataFrame([("A1ВВ", "[0.9, 0.5, 0.7]")], "p string, s string")
    r = df.select(plates.count_foreign_symbols(F.col("p")).alias("f"),
                  *[v.alias(k) for k, v in plates.symbol_confidence(F.col("p"), plates.parse_scores(F.col("s"))).items()]
                  ).first().asDict()
    assert r["f"] == 1
    assert r["sym_1"] == 0.5 and r["sym_В"] == 0.7 and r["sym_А"] == 1.0 and r["sym_0"] == 1.0
    empty = spark.createDataFrame([("[]",)], "s string").select(plates.parse_scores(F.col("s"))).first()[0]
    assert empty == [0.0]
