import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from martworks.operators.loading import (
    assign_surrogate_keys, incremental_batch, insert_if_absent, merge_additive, merge_latest, merge_upsert,
    scd2_versions, upsert_dimension)
from martworks.operators.relational import global_row_number, join_not_in, latest_by_key, max_with_ties

from tests.helpers import rows


def test_merge_upsert_keeps_null_updates_and_last_source_row(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, v string, n int")
    source = spark.createDataFrame([(1, None, 11, 1), (1, "z", 12, 2), (3, "c", 30, 1)], "k int, v string, n int, o int")
    out = merge_upsert(target, source, ["k"], order=["o"])
    got = rows(out.select("k", "v", "n"))
    assert got == [(1, "z", 12), (2, "b", 20), (3, "c", 30)]
    nulls = merge_upsert(target, spark.createDataFrame([(2, None, None)], "k int, v string, n int"), ["k"])
    assert (2, None, None) in rows(nulls)


def test_merge_upsert_empty_target_and_source(spark):
    empty = spark.createDataFrame([], "k int, v string")
    src = spark.createDataFrame([(1, "a")], "k int, v string")
    assert rows(merge_upsert(None, src, ["k"])) == [(1, "a")]
    assert rows(merge_upsert(src, empty, ["k"])) == [(1, "a")]


def test_insert_if_absent_existing_rows_win(spark):
    t = spark.createDataFrame([(1, "old")], "k int, v string")
    s = spark.createDataFrame([(1, "new", 5), (2, "b", 7), (2, "c", 3)], "k int, v string, id int")
    out = insert_if_absent(t.withColumn("id", t.k * 0), s, ["k"], order=["id"])
    assert rows(out.select("k", "v")) == [(1, "old"), (2, "c")]


def test_merge_latest_is_idempotent_and_order_free(spark):
    t0 = dt.datetime(2024, 1, 1)
    batch1 = spark.createDataFrame([("o1", "closed", t0 + dt.timedelta(hours=2), 2)], "k string, v string, ts timestamp_ntz, id long")
    late = spark.createDataFrame([("o1", "open", t0, 5)], "k string, v string, ts timestamp_ntz, id long")
    once = merge_latest(merge_latest(None, batch1, ["k"], ["ts", "id"]), late, ["k"], ["ts", "id"])
    twice = merge_latest(once, late, ["k"], ["ts", "id"])
    assert rows(once.select("k", "v")) == [("o1", "closed")] == rows(twice.select("k", "v"))


def test_scd2_three_versions_for_a_b_a_and_none_for_resend(spark):
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    ev = spark.createDataFrame([("r", "A", t[0], 1), ("r", "A", t[1], 2), ("r", "B", t[2], 3), ("r", "A", t[3], 4)],
                               "key string, name string, ts timestamp_ntz, id long")
    v = scd2_versions(ev, ["key"], ["name"], "ts", ["id"]).orderBy("active_from").collect()
    assert [(r.name, r.active_from, r.active_to) for r in v] == [
        ("A", t[0], t[2]), ("B", t[2], t[3]), ("A", t[3], dt.datetime(2099, 12, 31))]


def test_surrogate_keys_are_stable_and_increasing(spark):
    first = spark.createDataFrame([("b",), ("a",)], "nk string")
    dim = assign_surrogate_keys(None, first, ["nk"], ["nk"])
    assert rows(dim) == [("a", 1), ("b", 2)]
    more = spark.createDataFrame([("a",), ("c",), ("0",)], "nk string")
    dim2 = assign_surrogate_keys(dim, more, ["nk"], ["nk"])
    assert rows(dim2) == [("0", 3), ("a", 1), ("b", 2), ("c", 4)]


def test_upsert_dimension_updates_attributes_keeps_ids(spark):
    dim = spark.createDataFrame([(1, "u1", "old"), (2, "u2", "x")], "id long, uid string, name string")
    src = spark.createDataFrame([("u1", "new"), ("u3", "y")], "uid string, name string")
    out = upsert_dimension(dim, src, ["uid"], ["uid"])
    assert rows(out) == [(1, "u1", "new"), (2, "u2", "x"), (3, "u3", "y")]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=0, max_size=60, unique=True),
       st.integers(min_value=1, max_value=7))
def test_global_row_number_matches_sorted_positions(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(3)
    got = sorted(tuple(r) for r in global_row_number(df, ["v"], name="seq", partitions=parts).collect())
    assert got == [(v, i + 1) for i, v in enumerate(sorted(values))]


def test_incremental_batch_cursor_with_ties(spark):
    t0 = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(t0, 1), (t0, 2), (t0, 3), (t0 + dt.timedelta(1), 4)], "ts timestamp_ntz, id long")
    b1 = incremental_batch(df, ["ts", "id"], None, 2).collect()
    assert [r.id for r in b1] == [1, 2]
    b2 = incremental_batch(df, ["ts", "id"], [t0, 2], 2).collect()
    assert [r.id for r in b2] == [3, 4]


def test_merge_additive_adds_and_takes_latest_label(spark):
    t = spark.createDataFrame([("u", "p", 2, "old")], "u string, p string, n long, name string")
    s = spark.createDataFrame([("u", "p", 1, "new", 9)], "u string, p string, n long, name string, o long")
    out = merge_additive(t, s, ["u", "p"], ["n"], {"name": "o"}, order="o")
    assert rows(out) == [("u", "p", 3, "new")]


def test_latest_by_key_tie_break_and_hot_key(spark):
    data = [("hot", i, i % 3) for i in range(300)] + [("cold", 1, 0)]
    df = spark.createDataFrame(data, "k string, id int, v int")
    assert rows(latest_by_key(df, ["k"], ["id"])) == [("cold", 1, 0), ("hot", 299, 299 % 3)]


def test_join_not_in_null_on_right_removes_everything(spark):
    left = spark.createDataFrame([(1,), (2,)], "k int")
    assert rows(join_not_in(left, spark.createDataFrame([(1,)], "k int"), "k")) == [(2,)]
    assert rows(join_not_in(left, spark.createDataFrame([(1,), (None,)], "k int"), "k")) == []


def test_max_with_ties_keeps_all_maxima(spark):
    df = spark.createDataFrame([("a", 3), ("b", 3), ("c", 1)], "k string, n int")
    assert rows(max_with_ties(df, "n")) == [("a", 3), ("b", 3)]


def test_check_constraints_rules_unique_and_foreign(spark):
    from pyspark.sql import functions as F

    from martworks.operators.quality import check, check_constraints, in_domain, max_length, not_null

    df = spark.createDataFrame([(1, "a", 5, "x"), (2, "a", None, "yy"), (3, None, -1, "x"), (4, "b", 2, "q")],
                               "id int, k string, n int, s string")
    parent = spark.createDataFrame([("a",)], "k string")
    valid, bad = check_constraints(df, "id", [not_null("k"), check("check_n", F.col("n") >= 0),
                                              in_domain("s", ["x", "yy"]), max_length("s", 1)],
                                   unique=[["k"]], foreign=[("k", parent, "k")])
    assert rows(bad) == [(1, "unique_k"), (2, "length_s"), (2, "unique_k"), (3, "check_n"), (3, "not_null_k"),
                         (4, "domain_s"), (4, "fk_k")]
    assert rows(valid) == []
