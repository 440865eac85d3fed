"""Membership periods in the social network's groups, and the standing of its members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.plans.social import auth_history_events
from martworks.session import ensure_checkpoint_dir
from martworks.sources.files import read_table
from martworks.sources.store import job_store

MEMBER = ["user_id", "group_id"]


def membership_periods(history: DataFrame) -> DataFrame:
    """Turn membership events into periods that never overlap.

    ``add`` and ``create`` open a membership unless one is open, ``leave``
    closes it; other events change nothing.  Events of one moment count in
    alphabetical order.
    """
    in_order = Window.partitionBy(*MEMBER).orderBy("event_dt", "event")
    steps = history.filter(F.col("event").isin("add", "create", "leave")).withColumn("member", F.col("event") != "leave")
    turns = steps.withColumn("_was", F.lag("member", 1, False).over(in_order)).filter("member != _was")
    return turns.withColumn("left_at", F.lead("event_dt").over(in_order)).filter("member").select(
        *MEMBER, F.col("event_dt").alias("joined_at"), "left_at", F.col("user_id_from").alias("added_by"))


def with_messages(periods: DataFrame, dialogs: DataFrame) -> DataFrame:
    """Add what each member wrote in the group from joining until leaving."""
    written = dialogs.select(F.col("message_from").alias("user_id"), F.col("message_group").alias("group_id"), "message_ts")
    during = (F.col("message_ts") >= F.col("joined_at")) & (F.col("left_at").isNull() | (F.col("message_ts") < F.col("left_at")))
    counted = written.join(periods.select(*MEMBER, "joined_at", "left_at"), MEMBER).filter(during).groupBy(*MEMBER, "joined_at").agg(
        F.count("*").alias("messages_count"), F.min("message_ts").alias("first_message_ts"), F.max("message_ts").alias("last_message_ts"))
    return periods.join(counted, [*MEMBER, "joined_at"], "left").select(
        *periods.columns, F.coalesce("messages_count", F.lit(0)).alias("messages_count"), "first_message_ts", "last_message_ts")


def group_membership_periods_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per membership of a known user in a known group, with the member's messages."""
    users, groups, log, dialogs = (read_table(spark, root, t) for t in ("chat_users", "chat_groups", "group_log", "dialogs"))
    store = job_store(spark, "membership_periods")
    periods = store.publish("periods", membership_periods(auth_history_events(users, groups, log)))
    return with_messages(periods, dialogs)


def network_rank(dialogs: DataFrame, damping: float = 0.85, tolerance: float = 0.001) -> DataFrame:
    """Score everyone by who writes to them and how those score themselves.

    Each round passes ``damping`` of every score on along the sender's
    messages, that of people who wrote to nobody to all alike; the rest is
    shared out evenly.  No score can be further from the solution, relative
    to itself, than the largest change of a round relative to the even share,
    so the rounds end when that change is within ``tolerance``.  A round
    joins the stored links with the stored scores; the driver sees two numbers.
    """
    sent = dialogs.filter(F.col("message_to") != F.col("message_from")).groupBy("message_from", "message_to").agg(F.count("*").alias("n")).checkpoint()
    by_sender = sent.groupBy("message_from").agg(F.sum("n").alias("total"))
    links = sent.join(by_sender, "message_from").select("message_from", "message_to", (F.col("n") / F.col("total")).alias("share")).checkpoint()
    people = (by_sender.select(F.col("message_from").alias("user_id"), F.lit(0).cast("bigint").alias("received"), F.lit(True).alias("writes"))
              .unionByName(sent.select(F.col("message_to").alias("user_id"), F.col("n").alias("received"), F.lit(False).alias("writes")))
              .groupBy("user_id").agg(F.sum("received").alias("messages_received"), F.max("writes").alias("writes")).checkpoint())
    number = people.count()
    even = (1 - damping) / max(number, 1)
    scores = people.withColumns({"score": F.lit(1 / max(number, 1)), "change": F.lit(1.0)})
    state = F.max("change").alias("change"), F.coalesce(F.sum(F.when(~F.col("writes"), F.col("score"))), F.lit(0.0)).alias("silent")
    now = scores.agg(*state).first()
    while now["change"] is not None and now["change"] > tolerance * even:
        passed = (links.join(scores.select(F.col("user_id").alias("message_from"), "score"), "message_from")
                  .groupBy(F.col("message_to").alias("user_id")).agg(F.sum(F.col("score") * F.col("share")).alias("passed")))
        score = F.lit(even) + damping * (F.coalesce("passed", F.lit(0.0)) + now["silent"] / number)
        scores = scores.join(passed, "user_id", "left").select(
            "user_id", "messages_received", "writes", score.alias("score"), F.abs(score - F.col("score")).alias("change")).checkpoint()
        now = scores.agg(*state).first()
    return scores.select("user_id", "score", "messages_received")


def message_network_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Members of the message network with their standing and the messages they received."""
    ensure_checkpoint_dir(spark)
    return network_rank(read_table(spark, root, "dialogs"))


GROUP_MEMBERSHIP_PERIODS_SQL = """
WITH h AS (SELECT user_id, group_id, event, datetime AS t, min(user_id_from) AS added_by FROM group_log
           WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
             AND event IN ('add', 'create', 'leave') GROUP BY ALL),
b AS (SELECT *, lag(event) OVER w AS before FROM h WINDOW w AS (PARTITION BY user_id, group_id ORDER BY t, event)),
j AS (SELECT *, row_number() OVER (PARTITION BY user_id, group_id ORDER BY t, event) AS k FROM b
      WHERE (event = 'leave') <> (coalesce(before, 'leave') = 'leave')),
p AS (SELECT a.user_id, a.group_id, a.t AS joined_at, l.t AS left_at, a.added_by FROM j a
      LEFT JOIN j l ON l.user_id = a.user_id AND l.group_id = a.group_id AND l.k = a.k + 1 WHERE a.event <> 'leave')
SELECT p.*, count(d.message_id) AS messages_count, min(d.message_ts) AS first_message_ts, max(d.message_ts) AS last_message_ts
FROM p LEFT JOIN dialogs d ON d.message_from = p.user_id AND d.message_group = p.group_id AND d.message_ts >= joined_at
                          AND (left_at IS NULL OR d.message_ts < left_at)
GROUP BY ALL
"""
