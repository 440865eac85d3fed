"""Restaurant ad campaigns: a stream of campaign messages, kept while
active, fanned out to the restaurant's subscribers and written to a
feedback table and an outgoing topic in the same micro-batch.

Campaign message fields: restaurant_id, adv_campaign_id,
adv_campaign_content, adv_campaign_owner, adv_campaign_owner_contact,
adv_campaign_datetime_start, adv_campaign_datetime_end, datetime_created
(epoch seconds).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions import money
from martworks.functions.dates import epoch_seconds, parse_ts
from martworks.functions.documents import is_json_object
from martworks.operators.relational import latest_by_key
from martworks.plans.delivery import ORDER_TS_FORMAT, resolved_orders
from martworks.sources.files import read_table
from martworks.sources.store import TableStore, job_store
from martworks.streaming.sources import land_in_order, read_batches, run_available, write_batch

CAMPAIGN_SCHEMA = ("restaurant_id string, adv_campaign_id string, adv_campaign_content string, "
                   "adv_campaign_owner string, adv_campaign_owner_contact string, adv_campaign_datetime_start long, "
                   "adv_campaign_datetime_end long, datetime_created long")

NOTIFICATION_SCHEMA = CAMPAIGN_SCHEMA + ", client_id string, trigger_datetime_created int, feedback string"


def stream_parse(df: DataFrame, schema: str = CAMPAIGN_SCHEMA, value_col: str = "value") -> DataFrame:
    """Add the typed fields of JSON messages; malformed input gives NULL fields."""
    message = F.when(is_json_object(value_col), F.from_json(F.col(value_col), schema))
    return df.withColumn("_m", message).select(*[c for c in df.columns if c != value_col], "_m.*")


def active_campaigns(campaigns: DataFrame, now: Column | None = None) -> DataFrame:
    """Campaigns whose [start, end] contains ``now`` (both bounds count);
    early and expired messages are dropped for good.

    ``now`` is in epoch seconds: a column of the message, or by default the
    time at which its micro-batch runs.
    """
    now = F.unix_timestamp(F.current_timestamp()) if now is None else now
    return campaigns.filter((F.col("adv_campaign_datetime_start") <= now) & (now <= F.col("adv_campaign_datetime_end")))


def campaign_notifications(campaigns: DataFrame, subscribers: DataFrame, now: Column | None = None) -> DataFrame:
    """One row per active campaign and subscriber of its restaurant (a
    stream-static inner join), stamped with the processing time; no dedup."""
    fields = [c.split(" ")[0] for c in CAMPAIGN_SCHEMA.split(", ")]
    return active_campaigns(campaigns, now).select(*fields).join(subscribers.select("restaurant_id", "client_id"), "restaurant_id").select(
        *fields, "client_id", F.unix_timestamp(F.current_timestamp()).cast("int").alias("trigger_datetime_created"))


def fan_out_batch(batch: DataFrame, batch_id: int, table_path: str, topic_path: str, key_col: str = "client_id") -> int:
    """Write one micro-batch to both sinks; an empty batch writes nothing.

    The table sink gets a NULL ``feedback`` column; the topic sink gets the
    row as JSON without it, keyed by the client id (the restaurant id when
    there is no client column).  Both writes are keyed by batch id, so a
    replayed batch replaces its own output; a failing write fails the batch
    instead of moving the checkpoint past lost rows.
    """
    b = batch.persist()
    try:
        if b.limit(1).count() == 0:
            return 0
        write_batch(b.withColumn("feedback", F.lit(None).cast("string")), table_path, batch_id)
        key = F.col(key_col) if key_col in b.columns else F.col("restaurant_id")
        topic = b.select(key.cast("string").alias("key"), F.to_json(F.struct(*b.columns)).alias("value"))
        write_batch(topic, topic_path, batch_id)
        return 1
    finally:
        b.unpersist()


def run_campaigns(spark: SparkSession, landing: str, subscribers: DataFrame, table_path: str, topic_path: str,
                  checkpoint: str) -> None:
    """Handle all campaign messages that landed since the last run.

    A message counts as arriving at its ``received_ts``.  The checkpoint fixes
    which messages make up a batch before any sink is written, and both sinks
    keep a batch under its number.  A run that stopped anywhere, also between
    the sinks, repeats that batch in both, and neither loses or doubles a row.
    """
    stream = (spark.readStream.schema("id bigint, received_ts timestamp_ntz, value string, file_no bigint")
              .option("maxFilesPerTrigger", "1").parquet(landing))
    notes = campaign_notifications(stream_parse(stream), subscribers, epoch_seconds("received_ts"))
    run_available(notes.writeStream.foreachBatch(lambda b, i: fan_out_batch(b, i, table_path, topic_path)), checkpoint)


def stream_campaign_restart_job(spark: SparkSession, root: str, rows_per_batch: int = 10_000,
                                store: TableStore | None = None) -> DataFrame:
    """Two runs on the same sinks: the second resumes where the first stopped."""
    store = store or job_store(spark, "campaign_restart")
    messages = read_table(spark, root, "campaign_messages").select("id", "received_ts", "value")
    subscribers = read_table(spark, root, "restaurant_subscribers")
    middle = int(messages.agg(F.percentile_approx("id", 0.5)).first()[0] or 0)
    paths = [store.path(name) for name in ("subscribers_feedback", "topic_out", "_checkpoint")]
    first = 0
    for part in (messages.filter(F.col("id") <= middle), messages.filter(F.col("id") > middle)):
        first += land_in_order(part, store.path("landing"), rows_per_file=rows_per_batch, start_file=first)
        run_campaigns(spark, store.path("landing"), subscribers, *paths)
    return read_batches(spark, paths[0], f"{NOTIFICATION_SCHEMA}, batch_id int").drop("batch_id")


def campaign_conversion(messages: DataFrame, subscribers: DataFrame, orders: DataFrame) -> DataFrame:
    """What each campaign brought: subscribers reached, those who ordered while it ran, and their spending.

    ``orders`` has order_key, restaurant_id, user_id, order_ts and cost.  A
    campaign counts once, by its first active message.  Orders and campaigns
    meet by restaurant and day, so the orders of a busy restaurant spread over
    its days; the exact times are compared there.
    """
    arrived = epoch_seconds("received_ts")
    active = active_campaigns(stream_parse(messages), arrived).filter("restaurant_id IS NOT NULL AND adv_campaign_id IS NOT NULL")
    active = latest_by_key(active.select("adv_campaign_id", "restaurant_id", "id", arrived.alias("start"), F.col("adv_campaign_datetime_end").alias("end")),
                           ["adv_campaign_id"], ["id"], earliest=True)
    clients = subscribers.select("restaurant_id", F.col("client_id").alias("user_id")).distinct()
    reached = clients.groupBy("restaurant_id").agg(F.count("*").alias("clients_reached"))

    day = lambda c: F.floor(F.col(c) / 86400)
    bought = orders.withColumn("at", epoch_seconds("order_ts")).join(clients, ["restaurant_id", "user_id"], "left_semi")
    running = active.select("adv_campaign_id", "restaurant_id", "start", "end", F.explode(F.sequence(day("start"), day("end"))).alias("day"))
    won = (bought.withColumn("day", day("at")).join(running, ["restaurant_id", "day"]).filter("at BETWEEN start AND end")
           .groupBy("adv_campaign_id").agg(F.count_distinct("user_id").alias("clients_ordering"), F.count("*").alias("orders_count"),
                                           F.sum("cost").alias("revenue")))
    found = active.join(reached, "restaurant_id", "left").join(won, "adv_campaign_id", "left")
    found = found.fillna(0, ["clients_reached", "clients_ordering", "orders_count"])
    share = F.col("clients_ordering").cast("decimal(20,0)") * 100 / F.when(F.col("clients_reached") > 0, F.col("clients_reached").cast("decimal(20,0)"))
    return found.select("adv_campaign_id", "restaurant_id", "clients_reached", "clients_ordering", "orders_count",
                        F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"), money(share, 2, 5).alias("conversion"))


def campaign_conversion_job(spark: SparkSession, root: str) -> DataFrame:
    """Measure all campaigns by the closed orders of the order system."""
    orders = resolved_orders(read_table(spark, root, "order_docs"), read_table(spark, root, "entity_docs")).filter("final_status = 'CLOSED'")
    orders = orders.select("order_key", "restaurant_id", "user_id", parse_ts("date_text", ORDER_TS_FORMAT).alias("order_ts"), "cost")
    return campaign_conversion(read_table(spark, root, "campaign_messages"), read_table(spark, root, "restaurant_subscribers"), orders)
