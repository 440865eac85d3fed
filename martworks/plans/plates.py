"""Licence-plate reads: plate classes, foreign symbols, per-symbol
confidence, the model feature table and batch scoring.

A read has ``regno_recognize`` (the camera's text), ``afts_regno_ai`` (the
network's text), two overall scores, per-symbol and per-length score lists
as text (``"[0.9, 0.8]"``, ``"[]"``), camera type and class, the check
time and the direction.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plate classes: (label, full-match pattern) in the order they are tried;
# the first match wins.  Labels and patterns are kept exactly as the
# trained model knows them, including the leading space of one label and
# the army pattern that repeats an earlier one and therefore never wins.
PLATE_PATTERNS = [
    ("private car", r"^[А-Я]\d{3}[А-Я]{2}\d{2}(|\d)$"),
    (" lk_taxi_r_pricep", r"^[А-Я]{2}\d{5}(|\d)$"),
    ("lk_pricep_r_transit", r"^[А-Я]{2}\d{6}(|\d)$"),
    ("lk_moto_tract", r"^\d{4}[А-Я]{2}\d{2}(|\d)$"),
    ("some", r"^[А-Я]{1}\d{4}[А-Я]{2}$"),
    ("lk_transit", r"^[А-Я]{2}\d{3}[А-Я]\d{2}(|\d)$"),
    ("lk_export", r"^(T|Т)[А-Я]{2}\d{5}(|\d)$"),
    ("lk_mvd_avto", r"^[А-Я]\d{6}(|\d)$"),
    ("lk_mvd_moto", r"^\d{4}[А-Я]\d{2}(|\d)$"),
    ("lk_mvd_pricep", r"^\d{3}[А-Я]\d{2}(|\d)$"),
    ("lk_diplomat", r"^\d{3}(CD|СD|D|T|Т)\d{3}(|\d)(|\d)(|\d)$"),
    ("lk_army", r"^\d{4}[А-Я]{2}\d{2}(|\d)$"),
]
UNKNOWN = "unknown"

# Symbols the recognition network emits (digits, D and twelve Cyrillic letters).
AI_SYMBOLS = ["0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "D", "А", "В", "Е", "К", "М", "Н", "О", "Р", "С",
              "Т", "У", "Х"]
# Other Cyrillic letters that count as known symbols.
OLD_CYRILLIC_SYMBOLS = ["И", "Й", "Ц", "Г", "Ш", "Щ", "З", "Ъ", "Ф", "Ы", "П", "Л", "Д", "Ж", "Э", "Я", "Ч", "Ь", "Б", "Ю"]
# Latin letters without a Cyrillic look-alike that count as known symbols.
LATIN_SYMBOLS = ["Q", "W", "R", "Y", "U", "I", "S", "F", "G", "J", "L", "Z", "V", "N"]


def java_pattern(pattern: str) -> str:
    """A Python full-match pattern for Java's ``rlike``: anchored with
    ``\\A``/``\\z`` and with Unicode digits, as Python's ``\\d`` matches."""
    return r"\A(?:" + pattern.replace(r"\d", r"\p{Nd}") + r")\z"


def classify_plate(c: Column) -> Column:
    """Label of the first pattern the whole text matches, else 'unknown'."""
    expr = None
    for label, pattern in PLATE_PATTERNS:
        cond = c.rlike(java_pattern(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN))


def count_foreign_symbols(c: Column) -> Column:
    """Characters outside the three known alphabets (Latin look-alikes such
    as A, B, E are foreign)."""
    known = "".join(AI_SYMBOLS + OLD_CYRILLIC_SYMBOLS + LATIN_SYMBOLS)
    return F.length(F.translate(c, known, ""))


def parse_scores(c: Column) -> Column:
    """``"[a, b]"`` to an array of doubles; ``"[]"`` to [0]."""
    arr = F.from_json(c, "array<double>")
    return F.when(F.size(arr) == 0, F.array(F.lit(0.0))).otherwise(arr)


def symbol_confidence(plate: Column, scores: Column) -> dict[str, Column]:
    """Per network symbol its score in the plate: characters pair with scores
    up to the shorter length, a repeated character keeps its lowest score,
    and a symbol that does not occur gets 1."""
    pairs = F.arrays_zip(F.split(plate, "").alias("c"), scores.alias("s"))
    pairs = F.filter(pairs, lambda p: p["c"].isNotNull() & p["s"].isNotNull())
    def is_symbol(sym: str):
        return lambda p: p["c"] == F.lit(sym)

    out = {}
    for sym in AI_SYMBOLS:
        hit = F.filter(pairs, is_symbol(sym))
        out[f"sym_{sym}"] = F.coalesce(F.array_min(F.transform(hit, lambda p: p["s"])), F.lit(1.0))
    return out


def plate_features(reads: DataFrame) -> DataFrame:
    """The model's feature row per read, in one projection."""
    ts = F.to_timestamp_ntz(F.col("time_check"))
    sym = parse_scores(F.col("afts_regno_ai_char_scores"))
    length = parse_scores(F.col("afts_regno_ai_length_scores"))
    conf = symbol_confidence(F.col("afts_regno_ai"), sym)
    return reads.select(
        "afts_regno_ai_score", "direction", "recognition_accuracy", "camera_type", "camera_class",
        F.array_max(sym).alias("max_sym_score"), F.array_min(sym).alias("min_sym_score"),
        F.array_max(length).alias("max_len_score"),
        F.length("afts_regno_ai").alias("ai_len"), F.length("regno_recognize").alias("cam_len"),
        F.array_join(F.split("regno_recognize", ""), " ").alias("regno_recognize_text"),
        F.array_join(F.split("afts_regno_ai", ""), " ").alias("afts_regno_ai_text"),
        F.date_format(ts, "EEEE").alias("weekday"), F.date_format(ts, "MMMM").alias("month"), F.hour(ts).alias("hour"),
        classify_plate(F.col("regno_recognize")).alias("regno_template"),
        classify_plate(F.col("afts_regno_ai")).alias("regno_template_ai"),
        count_foreign_symbols(F.col("regno_recognize")).alias("foreign_sym"),
        *[v.alias(k) for k, v in conf.items()])


class LinearSoftmaxModel:
    """A small multinomial linear model stored as JSON: feature names,
    class labels, weights (classes x features) and biases."""

    def __init__(self, feature_names_: list[str], classes_: list[str], weights, bias):
        self.feature_names_ = list(feature_names_)
        self.classes_ = list(classes_)
        self.weights = np.asarray(weights, dtype="float64")
        self.bias = np.asarray(bias, dtype="float64")

    def predict_proba(self, x: pd.DataFrame) -> np.ndarray:
        z = x[self.feature_names_].to_numpy(dtype="float64") @ self.weights.T + self.bias
        z -= z.max(axis=1, keepdims=True)
        e = np.exp(z)
        return e / e.sum(axis=1, keepdims=True)

    def to_json(self) -> str:
        return json.dumps({"feature_names": self.feature_names_, "classes": self.classes_,
                           "weights": self.weights.tolist(), "bias": self.bias.tolist()})

    @staticmethod
    def from_json(text: str) -> "LinearSoftmaxModel":
        d = json.loads(text)
        return LinearSoftmaxModel(d["feature_names"], d["classes"], d["weights"], d["bias"])


def score_model(features: DataFrame, model_json: str, loader=LinearSoftmaxModel.from_json) -> DataFrame:
    """Class probabilities per feature row.

    An iterator pandas UDF builds the model once per task and scores whole
    Arrow batches; features are ordered as the model names them.
    """
    model = loader(model_json)
    names = model.feature_names_

    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        m = loader(model_json)
        for cols in batches:
            frame = pd.concat(cols, axis=1)
            frame.columns = names
            yield pd.Series(list(m.predict_proba(frame).astype("float64")))

    udf = F.pandas_udf(predict, "array<double>")
    scored = features.withColumn("probabilities", udf(*[F.col(n).cast("double") for n in names]))
    return scored.select("*", *[F.col("probabilities")[i].alias(f"p_{c}") for i, c in enumerate(model.classes_)])
