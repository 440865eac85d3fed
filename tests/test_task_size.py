"""Jobs whose work is dealt out to many tasks, none of which gathers a batch or a table."""

import datetime as dt
import json

from martworks.operators.relational import union_distinct
from martworks.plans import bonuses
from martworks.sources.files import read_increments


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(df):
    return plan(df).count("Exchange hashpartitioning")


def test_event_batches_are_cut_without_losing_rows_that_share_an_id(spark, tmp_path):
    rows = [(i, dt.datetime(2024, 1, 1), "user_login", json.dumps({"user_id": 1})) for i in (1, 2, 2, 3, 4)]
    spark.createDataFrame(rows, "id bigint, event_ts timestamp_ntz, event_type string, event_value string") \
        .write.parquet(f"{tmp_path}/bonus_events.parquet")
    for size in (1, 2, 3, None):
        assert [r.logins_count for r in bonuses.bonus_account_totals_job(spark, str(tmp_path), size).collect()] == [5]


def test_union_of_mostly_different_rows_is_dealt_out_before_it_is_aggregated(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a"), (None, "a")], "id int, name string")
    found = union_distinct(rows, rows, deal_by=["id"])
    assert "Aggregate" not in plan(found).split("Exchange hashpartitioning")[1]
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.distinct().collect()))


def test_daily_files_are_read_without_shuffling_their_lines(spark, tmp_path):
    spark.createDataFrame([("a", 1), ("b", 2)], "uniq_id string, n int").coalesce(1).write.option("header", "true").csv(f"{tmp_path}/day=2024-01-01")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        found = read_increments(spark, str(tmp_path), "uniq_id string, n int", "uniq_id")
        assert shuffles(found) == 0
        assert sorted((r.uniq_id, r.n) for r in found.collect()) == [("a", 1), ("b", 2)]
    finally:
        spark.conf.set(limit, before)
