"""Loads and joins on keys that may be NULL, limits that are gone, and model scoring."""

import numpy as np
import pytest

from martworks.operators.geo import nearest_point
from martworks.operators.loading import assign_surrogate_keys, upsert_dimension
from martworks.operators.relational import join_not_in, join_null_safe
from martworks.plans.plates import LinearSoftmaxModel, score_model
from martworks.plans.production import parse_production_line
from martworks.sources.files import write_partitioned


def test_not_in(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    right = lambda *ks: spark.createDataFrame([(k,) for k in ks], "k int")
    keys = lambda df: sorted((r.k for r in df.collect()), key=str)
    assert keys(join_not_in(left, right(), "k")) == [1, 2, None]
    assert keys(join_not_in(left, right(1), "k")) == [2]
    assert keys(join_not_in(left, right(1, None), "k")) == []


def test_null_natural_keys_get_one_id(spark):
    new = spark.createDataFrame([("a", None), (None, None), ("b", "x")], "name string, mail string")
    keys = ["name", "mail"]
    dim = assign_surrogate_keys(None, new, keys, keys)
    assert assign_surrogate_keys(dim, new, keys, keys).count() == 3
    assert upsert_dimension(dim, new, keys, keys).count() == 3
    assert join_null_safe(new, dim, keys).select("id").distinct().count() == 3


def test_long_product_names_are_whole(spark):
    name = "n" * 100_050
    row = parse_production_line(spark.createDataFrame([(f"[1] {name},7",)], "data string")).first()
    assert (row.product_name, row.quantity) == (name, 7)


def test_nearest_of_many_points(spark):
    points = spark.range(2_500).selectExpr("id AS order_key", "id", "concat('c', id) AS name", "0D AS lat", "id / 20D AS lon")
    events = spark.createDataFrame([(0.0, 120.01), (0.0, None)], "lat double, lon double")
    assert [r.city for r in nearest_point(events, points).orderBy("lon").collect()] == [None, "c2400"]


def test_an_emptied_date_is_empty(spark, tmp_path):
    path = f"file://{tmp_path}/t"
    rows = spark.range(4).selectExpr("id", "date_add(date'2024-01-01', int(id % 2)) AS date")
    write_partitioned(rows, path)
    write_partitioned(rows.limit(0), path, date="2024-01-02")
    assert {str(r.date) for r in spark.read.parquet(path).collect()} == {"2024-01-01"}


def test_model_scores_equal_a_hand_calculation(spark):
    model = LinearSoftmaxModel(["a", "b"], ["x", "y"], [[1.0, 0.0], [0.0, 2.0]], [0.5, 0.0])
    row = score_model(spark.createDataFrame([(1.0, 3.0)], "a double, b double"), model.to_json()).first()
    scores = np.exp(np.array([[1.0, 3.0]]) @ np.array(model.weights) + np.array([0.5, 0.0]))
    assert list(row.probabilities) == pytest.approx((scores / scores.sum()).ravel().tolist())
