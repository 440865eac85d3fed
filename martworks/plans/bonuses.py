"""Running bonus accounts, kept from the event outbox of the bonus system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.documents import is_json_object, parse
from martworks.operators.loading import batch_ends, incremental_batch, merge_additive
from martworks.sources.files import read_table
from martworks.sources.store import TableStore, job_store

EVENT_SCHEMA = ("user_id bigint, rank_id int, balance decimal(19,5), "
                "product_payments array<struct<bonus_payment:decimal(19,5),bonus_grant:decimal(19,5)>>")
SUMS = ["transactions_count", "bonus_paid", "bonus_granted", "logins_count"]
NEWEST = ["rank_event", "balance_event", "last_event_ts"]
TABLE = "bonus_accounts"


def account_changes(events: DataFrame) -> DataFrame:
    """What a batch of events adds to each user's account.

    ``rank_event`` and ``balance_event`` hold the newest event of their kind,
    its id first, so the greater of two is the newer one.  Events without a
    JSON object or a user are skipped.
    """
    e = events.filter(is_json_object("event_value")).select("id", "event_ts", "event_type", parse("event_value", EVENT_SCHEMA).alias("e"))
    zero = F.lit(0).cast("decimal(29,5)")
    paid = lambda field: F.when(F.col("event_type") == "bonus_transaction", F.aggregate(
        F.coalesce("e.product_payments", F.array()), zero, lambda s, p: (s + F.coalesce(p[field], zero)).cast("decimal(29,5)"))).otherwise(zero)
    newest = lambda kind, field: F.max(F.when(F.col("event_type") == kind, F.struct("id", F.col(f"e.{field}").alias("value"))))
    return e.filter("e.user_id IS NOT NULL").groupBy(F.col("e.user_id").alias("user_id")).agg(
        F.count_if(F.col("event_type") == "bonus_transaction").alias("transactions_count"),
        F.sum(paid("bonus_payment")).cast("decimal(29,5)").alias("bonus_paid"),
        F.sum(paid("bonus_grant")).cast("decimal(29,5)").alias("bonus_granted"),
        F.count_if(F.col("event_type") == "user_login").alias("logins_count"),
        newest("user_rank", "rank_id").alias("rank_event"), newest("user_balance", "balance").alias("balance_event"),
        F.max("event_ts").alias("last_event_ts"))


def waiting_events(store: TableStore, events: DataFrame) -> DataFrame:
    """Events after the last one that the stored accounts include."""
    cursor = store.meta(TABLE).get("cursor")
    return incremental_batch(events, ["id"], None if cursor is None else [int(cursor)])


def load_batch(store: TableStore, events: DataFrame, through: int) -> None:
    """Add the waiting events up to the id ``through`` to the stored accounts.

    The new totals and the last id taken are committed together, so a batch
    that is repeated after a stop adds nothing twice.
    """
    changes = account_changes(waiting_events(store, events).filter(F.col("id") <= through))
    totals = merge_additive(store.read(TABLE), changes, ["user_id"], SUMS, greatest=NEWEST)
    totals = totals.select(*[F.col(c).cast(changes.schema[c].dataType) for c in changes.columns])
    store.publish(TABLE, totals, meta={"cursor": through})


def bonus_account_totals_job(spark: SparkSession, root: str, batch_size: int | None = 1_000_000,
                             store: TableStore | None = None) -> DataFrame:
    """Take all outstanding events in batches and return one row per user."""
    store = store or job_store(spark, "bonus_accounts")
    events = read_table(spark, root, "bonus_events")
    for through in batch_ends(waiting_events(store, events), "id", batch_size):
        load_batch(store, events, through)
    accounts = store.read(TABLE)
    if accounts is None:
        accounts = account_changes(events.limit(0))
    return accounts.select(
        "user_id", "transactions_count", *[F.col(c).cast("decimal(19,5)").alias(c) for c in ("bonus_paid", "bonus_granted")],
        "logins_count", F.col("rank_event.value").alias("rank_id"), F.col("balance_event.value").alias("balance"), "last_event_ts")


BONUS_ACCOUNT_TOTALS_SQL = """
WITH e AS (SELECT * FROM bonus_events
           WHERE coalesce(try(json_type(event_value)) = 'OBJECT', false) AND event_value->>'$.user_id' IS NOT NULL),
p AS (SELECT CAST(event_value->>'$.user_id' AS BIGINT) AS user_id, unnest(CAST(event_value->'$.product_payments' AS JSON[])) AS p
      FROM e WHERE event_type = 'bonus_transaction'),
s AS (SELECT user_id, sum(CAST(p->>'$.bonus_payment' AS DECIMAL(19,5))) AS paid, sum(CAST(p->>'$.bonus_grant' AS DECIMAL(19,5))) AS granted
      FROM p GROUP BY 1),
t AS (SELECT CAST(event_value->>'$.user_id' AS BIGINT) AS user_id,
             count(*) FILTER (WHERE event_type = 'bonus_transaction') AS transactions_count,
             count(*) FILTER (WHERE event_type = 'user_login') AS logins_count,
             CAST(max_by(event_value->>'$.rank_id', id) FILTER (WHERE event_type = 'user_rank') AS INTEGER) AS rank_id,
             CAST(max_by(event_value->>'$.balance', id) FILTER (WHERE event_type = 'user_balance') AS DECIMAL(19,5)) AS balance,
             max(event_ts) AS last_event_ts FROM e GROUP BY 1)
SELECT user_id, transactions_count, coalesce(paid, 0) AS bonus_paid, coalesce(granted, 0) AS bonus_granted,
       logins_count, rank_id, balance, last_event_ts
FROM t LEFT JOIN s USING (user_id)
"""
