"""Food delivery warehouse: staging, dimensions, facts and settlement marts.

Inputs are the raw sources as their loaders receive them:

* ``order_docs``  (id, object_id, object_type, update_ts, object_value) - order JSON
* ``entity_docs`` (id, collection, object_id, object_value, update_ts) - users,
  couriers and restaurants (with their menus)
* ``bonus_events`` (id, event_ts, event_type, event_value) - bonus outbox
* ``delivery_docs`` (id, object_id, object_value) - courier API pages

JSON is parsed once per column with a declared schema; text that is not a
JSON object never reaches the typed layers.  "Current" documents are the
greatest (update_ts, id) per object id, chosen with a partial aggregate.

Jobs that keep a table between runs take its ``store``: the stored rows are
merged with the new documents and keep their ids.  Without one a run starts
from nothing in a new folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.functions import money
from martworks.functions.dates import open_end, parse_ts, parse_ts_micros, truncate_seconds
from martworks.functions.documents import (
    BONUS_TRANSACTION_SCHEMA, COURIER_SCHEMA, DELIVERY_SCHEMA, ORDER_SCHEMA,
    RESTAURANT_SCHEMA, USER_SCHEMA, edit_json_items, is_json_object, parse)
from martworks.operators.loading import (
    assign_surrogate_keys, insert_if_absent, merge_upsert, scd2_versions, upsert_dimension)
from martworks.operators.quality import check, check_constraints, not_null
from martworks.operators.relational import global_row_number, latest_by_key, max_with_ties
from martworks.sources.files import read_table
from martworks.sources.partitions import insert_new, read_partitions, replace_rows, upsert_latest
from martworks.sources.store import TableStore, job_store

ORDER_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
FEE_RATE = 0.25
# Courier pay by average rating: (upper bound of rate_avg, share of the total, minimum).
COURIER_PAY_TIERS = [(4.0, 0.05, 100), (4.5, 0.07, 150), (4.9, 0.08, 175), (None, 0.10, 200)]
TIP_SHARE = 0.95


def _dec(x: float | int, p: int = 10, s: int = 2) -> Column:
    return F.lit(str(x)).cast(f"decimal({p},{s})")


# --------------------------------------------------------------------------
# current documents

def current_orders(order_docs: DataFrame) -> DataFrame:
    """Per order object id its parseable ``order`` row with the greatest
    (update_ts, id); ``o`` holds the typed JSON."""
    rows = order_docs.filter((F.col("object_type") == "order") & is_json_object("object_value"))
    latest = latest_by_key(rows.select("object_id", "update_ts", "id", "object_value"),
                           ["object_id"], ["update_ts", "id"])
    return latest.withColumn("o", parse("object_value", ORDER_SCHEMA))


def latest_documents(entity_docs: DataFrame, collection: str, schema: str) -> DataFrame:
    """Per object id of a collection the parseable row with the greatest
    (update_ts, id); ``d`` holds the typed JSON."""
    rows = entity_docs.filter((F.col("collection") == collection) & is_json_object("object_value"))
    latest = latest_by_key(rows.select("object_id", "update_ts", "id", "object_value"),
                           ["object_id"], ["update_ts", "id"])
    return latest.withColumn("d", parse("object_value", schema))


def collection_ids(entity_docs: DataFrame, collection: str) -> DataFrame:
    """Distinct object ids of a collection (any row, parseable or not)."""
    return entity_docs.filter(F.col("collection") == collection).select("object_id").distinct()


def first_couriers(entity_docs: DataFrame) -> DataFrame:
    """Courier id and name from each courier's first staged parseable row."""
    rows = entity_docs.filter((F.col("collection") == "couriers") & is_json_object("object_value"))
    first = latest_by_key(rows.select("object_id", "id", "object_value"), ["object_id"], ["id"], earliest=True)
    return first.select(F.col("object_id").alias("courier_id"),
                        parse("object_value", COURIER_SCHEMA)["name"].alias("courier_name"),
                        F.col("id").alias("_first_id"))


def resolved_orders(order_docs: DataFrame, entity_docs: DataFrame) -> DataFrame:
    """Current orders whose user and restaurant exist in the entity documents."""
    cur = current_orders(order_docs)
    flat = cur.select("object_id", F.col("o._id").alias("order_key"), F.col("o.final_status").alias("final_status"),
                      F.col("o.restaurant.id").alias("restaurant_id"), F.col("o.user.id").alias("user_id"),
                      F.col("o.date").alias("date_text"), F.col("o.order_items").alias("order_items"),
                      F.col("o.cost").alias("cost"), F.col("o.payment").alias("payment"))
    users = collection_ids(entity_docs, "users").withColumnRenamed("object_id", "user_id")
    rests = collection_ids(entity_docs, "restaurants").withColumnRenamed("object_id", "restaurant_id")
    return flat.join(users, "user_id", "left_semi").join(rests, "restaurant_id", "left_semi")


# --------------------------------------------------------------------------
# staging

STAGING_COLUMNS = ["object_id", "object_value", "update_ts", "id"]


def staging_sources(order_docs: DataFrame, entity_docs: DataFrame, delivery_docs: DataFrame,
                    bonus_events: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    """Each staging source as (rows, load mode); rows carry STAGING_COLUMNS."""
    orders = order_docs.filter(F.col("object_type") == "order").select(*STAGING_COLUMNS)
    ent = entity_docs.select(*STAGING_COLUMNS, "collection")
    return {
        "orders": (orders, "upsert"),
        "users": (ent.filter(F.col("collection") == "users").select(*STAGING_COLUMNS), "upsert"),
        "restaurants": (ent.filter(F.col("collection") == "restaurants").select(*STAGING_COLUMNS), "upsert"),
        "couriers": (ent.filter(F.col("collection") == "couriers")
                     .select("object_id", "object_value", F.lit(None).cast("timestamp_ntz").alias("update_ts"), "id"),
                     "insert"),
        "deliveries": (delivery_docs.select("object_id", "object_value",
                                            F.lit(None).cast("timestamp_ntz").alias("update_ts"), "id"), "insert"),
        "bonus_events": (bonus_events.select(F.col("id").cast("string").alias("object_id"),
                                             F.col("event_value").alias("object_value"),
                                             F.col("event_ts").alias("update_ts"), "id"), "append"),
    }


def stage_increment(store: TableStore, name: str, rows: DataFrame, mode: str,
                    batch_size: int | None = None) -> int:
    """Load the next id-ordered batch of a source into its staging table.

    The batch is the rows above the stored id cursor (at most
    ``batch_size``); the new cursor is saved right after the data it covers,
    so a crash repeats a batch at worst, and every mode is idempotent:
    ``upsert`` keeps the greatest (update_ts, id) per object id, ``insert``
    the smallest id, ``append`` each id once.  An upsert rewrites only the
    months it touches, the others append.  Returns the batch row count.
    """
    cursor = store.meta(name).get("cursor")
    batch = rows if cursor is None else rows.filter(F.col("id") > F.lit(int(cursor)))
    if batch_size is not None:
        batch = batch.orderBy("id").limit(batch_size)
    stats = batch.agg(F.max("id").alias("m"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return 0
    batch = store.publish(f"{name}_batch", with_month(batch.select(*STAGING_COLUMNS)))
    if mode == "upsert":
        upsert_latest(batch, ["object_id"], ["update_ts", "id"], f"{store.path(name)}/rows", "month")
    else:
        insert_new(batch, ["id"] if mode == "append" else ["object_id"], ["id"], f"{store.path(name)}/rows")
    store.save_mark(name, {"cursor": int(stats["m"]), "rows": int(stats["n"])})
    return int(stats["n"])


def with_month(docs: DataFrame) -> DataFrame:
    """Documents with the month of their ``update_ts``, by which staging tables are stored."""
    return docs.withColumn("month", F.trunc(F.to_date("update_ts"), "month"))


def delivery_staging_load_job(spark: SparkSession, root: str, batch_size: int | None = None,
                              store: TableStore | None = None) -> DataFrame:
    """Stage all six sources until caught up; one row per (source, object_id).

    Each source loads everything above its cursor in one pass, or in batches
    of ``batch_size`` rows if that is given.
    """
    store = store or job_store(spark, "delivery_staging")
    sources = staging_sources(read_table(spark, root, "order_docs"), read_table(spark, root, "entity_docs"),
                              read_table(spark, root, "delivery_docs"), read_table(spark, root, "bonus_events"))
    out = None
    for name, (rows, mode) in sources.items():
        while stage_increment(store, f"stg_{name}", rows, mode, batch_size) == batch_size:
            pass
        staged = read_partitions(spark, f"{store.path(f'stg_{name}')}/rows", with_month(rows.select(*STAGING_COLUMNS)))
        staged = staged.select(F.lit(name).alias("source"), "object_id", "object_value", "update_ts")
        out = staged if out is None else out.unionByName(staged)
    return out


# --------------------------------------------------------------------------
# dimensions

def dim_users(entity_docs: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """User dimension: latest parseable document per user; surrogate ids
    stable across loads, new users numbered after the stored ones."""
    rows = entity_docs.filter((F.col("collection") == "users") & is_json_object("object_value"))
    first_seen = rows.groupBy("object_id").agg(F.min("id").alias("_first_id"))
    latest = latest_documents(entity_docs, "users", USER_SCHEMA).join(first_seen, "object_id")
    src = latest.select(F.col("object_id").alias("user_id"), F.col("d.name").alias("user_name"),
                        F.col("d.login").alias("user_login"), "_first_id")
    out = upsert_dimension(dim.withColumn("_first_id", F.lit(None).cast("long")) if dim is not None else None,
                           src, ["user_id"], ["_first_id", "user_id"])
    return out.select("id", "user_id", "user_name", "user_login")


def dim_users_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or job_store(spark, "dim_users")
    dim = dim_users(read_table(spark, root, "entity_docs"), store.read("dm_users"))
    return store.publish("dm_users", dim)


def dim_couriers(entity_docs: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Insert-only courier dimension from the first staged row per courier."""
    src = first_couriers(entity_docs)
    out = upsert_dimension(dim.withColumn("_first_id", F.lit(None).cast("long")) if dim is not None else None,
                           src, ["courier_id"], ["_first_id", "courier_id"], update=False)
    return out.select("id", "courier_id", "courier_name")


def dim_couriers_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or job_store(spark, "dim_couriers")
    dim = dim_couriers(read_table(spark, root, "entity_docs"), store.read("dm_couriers"))
    return store.publish("dm_couriers", dim)


def restaurant_events(entity_docs: DataFrame) -> DataFrame:
    rows = entity_docs.filter((F.col("collection") == "restaurants") & is_json_object("object_value"))
    return rows.select(F.col("object_id").alias("restaurant_id"), "update_ts", "id",
                       parse("object_value", RESTAURANT_SCHEMA).alias("d"))


def dim_restaurants_scd2(entity_docs: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Restaurant name history, half-open [active_from, active_to).

    Stored versions act as earlier events, so re-applying documents adds
    no version and a name change closes the open one at its update_ts.
    """
    ev = restaurant_events(entity_docs).select("restaurant_id", F.col("d.name").alias("restaurant_name"),
                                               "update_ts", "id")
    if dim is not None:
        prior = dim.select("restaurant_id", "restaurant_name", F.col("active_from").alias("update_ts"),
                           F.lit(None).cast("long").alias("id"))
        ev = prior.unionByName(ev.join(prior.select("restaurant_id", "restaurant_name", "update_ts"),
                                       ["restaurant_id", "restaurant_name", "update_ts"], "left_anti"))
    v = scd2_versions(ev, ["restaurant_id"], ["restaurant_name"], "update_ts", ["id"])
    return v.select("restaurant_id", "restaurant_name", "active_from", "active_to")


def dim_restaurants_scd2_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or job_store(spark, "dim_restaurants")
    dim = dim_restaurants_scd2(read_table(spark, root, "entity_docs"), store.read("dm_restaurants"))
    return store.publish("dm_restaurants", dim)


def dim_products_scd2(entity_docs: DataFrame) -> DataFrame:
    """Product versions from the menus inside restaurant documents.

    A product is (restaurant, menu _id).  Walking a restaurant's documents
    in (update_ts, id) order, a version opens where the product appears
    after being absent or with another name or price, and closes at the
    first later document that drops or changes it.
    """
    ev = restaurant_events(entity_docs)
    w = Window.partitionBy("restaurant_id").orderBy(F.col("update_ts").asc_nulls_last(), "id")
    docs = ev.withColumn("seq", F.row_number().over(w))
    items = (docs.select("restaurant_id", "seq", "update_ts", F.posexplode("d.menu").alias("pos", "m"))
             .select("restaurant_id", "seq", "update_ts", "pos", F.col("m._id").alias("product_id"),
                     F.col("m.name").alias("product_name"), F.col("m.price").alias("product_price"),
                     F.col("m.category").alias("category")))
    items = latest_by_key(items, ["restaurant_id", "seq", "product_id"], [-F.col("pos")])
    wp = Window.partitionBy("restaurant_id", "product_id").orderBy("seq")
    starts = (~F.lag("seq").over(wp).eqNullSafe(F.col("seq") - 1)
              | ~F.lag("product_name").over(wp).eqNullSafe(F.col("product_name"))
              | ~F.lag("product_price").over(wp).eqNullSafe(F.col("product_price")))
    flagged = items.withColumn("_start", starts.cast("int"))
    flagged = flagged.withColumn("_ver", F.sum("_start").over(wp.rowsBetween(Window.unboundedPreceding, 0)))
    versions = flagged.groupBy("restaurant_id", "product_id", "_ver").agg(
        F.min_by(F.struct("product_name", "product_price", "category", "update_ts"), F.col("seq")).alias("v"),
        F.max("seq").alias("_last"))
    ends = docs.select("restaurant_id", (F.col("seq") - 1).alias("_last"), F.col("update_ts").alias("_end"))
    return (versions.join(ends, ["restaurant_id", "_last"], "left")
            .select("product_id", "restaurant_id", F.col("v.product_name").alias("product_name"),
                    F.col("v.product_price").cast("decimal(14,2)").alias("product_price"),
                    F.col("v.category").alias("category"), F.col("v.update_ts").alias("active_from"),
                    F.coalesce(F.col("_end"), open_end()).alias("active_to")))


def dim_products_scd2_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "dim_products")
    return store.publish("dm_products", dim_products_scd2(read_table(spark, root, "entity_docs")))


def dim_timestamps(order_docs: DataFrame) -> DataFrame:
    """Distinct order times of the current orders with their parts."""
    ts = current_orders(order_docs).select(parse_ts(F.col("o.date"), ORDER_TS_FORMAT).alias("ts"))
    ts = ts.filter(F.col("ts").isNotNull()).distinct()
    return ts.select("ts", F.year("ts").cast("smallint").alias("year"), F.month("ts").cast("smallint").alias("month"),
                     F.dayofmonth("ts").cast("smallint").alias("day"),
                     F.date_format("ts", "HH:mm:ss").alias("time"), F.to_date("ts").alias("date"))


def dim_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "dim_timestamps")
    return store.publish("dm_timestamps", dim_timestamps(read_table(spark, root, "order_docs")))


def dim_orders(order_docs: DataFrame, entity_docs: DataFrame) -> DataFrame:
    """Current orders whose user, restaurant and time all resolve."""
    r = resolved_orders(order_docs, entity_docs)
    r = r.withColumn("order_ts", parse_ts("date_text", ORDER_TS_FORMAT)).filter(F.col("order_ts").isNotNull())
    return r.select("order_key", F.col("final_status").alias("order_status"), "restaurant_id", "user_id", "order_ts")


def dim_orders_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or job_store(spark, "dim_orders")
    src = dim_orders(read_table(spark, root, "order_docs"), read_table(spark, root, "entity_docs"))
    return store.publish("dm_orders", merge_upsert(store.read("dm_orders"), src, ["order_key"]))


# --------------------------------------------------------------------------
# deliveries

def first_deliveries(delivery_docs: DataFrame) -> DataFrame:
    """Per order object id the first staged (smallest id) parseable row."""
    rows = delivery_docs.filter(is_json_object("object_value"))
    first = latest_by_key(rows.select("object_id", "id", "object_value"), ["object_id"], ["id"], earliest=True)
    return first.withColumn("j", parse("object_value", DELIVERY_SCHEMA))


def typed_delivery(first: DataFrame) -> DataFrame:
    j = F.col("j")
    return first.select(
        j["order_id"].alias("order_id"), j["delivery_id"].alias("delivery_id"), j["courier_id"].alias("courier_id"),
        truncate_seconds(parse_ts_micros(j["order_ts"])).alias("order_ts"), j["address"].alias("address"),
        truncate_seconds(parse_ts_micros(j["delivery_ts"])).alias("delivery_ts"),
        j["rate"].try_cast("smallint").alias("rate"), j["tip_sum"].cast("decimal(14,2)").alias("tip_sum"),
        j["sum"].cast("decimal(14,2)").alias("sum"))


def fact_deliveries(delivery_docs: DataFrame, entity_docs: DataFrame) -> DataFrame:
    """Typed deliveries of known couriers (first staged row per order)."""
    couriers = collection_ids(entity_docs, "couriers").withColumnRenamed("object_id", "courier_id")
    return typed_delivery(first_deliveries(delivery_docs)).join(couriers, "courier_id", "left_semi").select(
        "order_id", "delivery_id", "courier_id", "order_ts", "address", "delivery_ts", "rate", "tip_sum", "sum")


def fact_deliveries_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    store = store or job_store(spark, "fact_deliveries")
    src = fact_deliveries(read_table(spark, root, "delivery_docs"), read_table(spark, root, "entity_docs"))
    return store.publish("dm_delivery", insert_if_absent(store.read("dm_delivery"), src, ["order_id"]))


def courier_pay(rate_avg: Column, total: Column) -> Column:
    """Rating-based courier pay: a share of the total with a floor."""
    expr = None
    for bound, share, floor in COURIER_PAY_TIERS:
        value = F.greatest(total * _dec(share, 4, 2), _dec(floor, 10, 2))
        if bound is None:
            expr = expr.otherwise(value) if expr is not None else value
        else:
            cond = rate_avg < F.lit(bound)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(rate_avg.isNotNull(), expr)


def courier_ledger(delivery_docs: DataFrame, entity_docs: DataFrame, order_docs: DataFrame,
                   per_order: bool = True) -> DataFrame:
    """Courier payout ledger.

    ``per_order=True`` groups by order as well (the established grain: one
    row per courier, month and order); ``False`` gives one row per courier
    and month.  Only deliveries of known orders count.
    """
    known_orders = order_docs.select(F.col("object_id").alias("order_id")).distinct()
    d = fact_deliveries(delivery_docs, entity_docs).join(known_orders, "order_id", "left_semi")
    names = first_couriers(entity_docs).select("courier_id", "courier_name")
    keys = (["order_id"] if per_order else []) + ["courier_id", "settlement_year", "settlement_month"]
    g = (d.withColumn("settlement_year", F.make_date(F.year("order_ts"), F.lit(1), F.lit(1)))
         .withColumn("settlement_month", F.month("order_ts").cast("smallint"))
         .groupBy(*keys).agg(F.count(F.lit(1)).alias("orders_count"), F.sum("sum").alias("_total"),
                             F.sum("rate").alias("_rsum"), F.count("rate").alias("_rn"),
                             F.sum("tip_sum").alias("_tips")))
    g = g.withColumn("_rate", F.try_divide(F.col("_rsum").cast("decimal(20,0)"), F.col("_rn").cast("decimal(20,0)")))
    pay = courier_pay(F.col("_rate"), F.col("_total"))
    g = g.join(names, "courier_id", "left")
    return g.select(
        *keys[:-3], "courier_id", "courier_name", "settlement_year", "settlement_month",
        F.col("orders_count").cast("int"), money(F.col("_total")).alias("orders_total_sum"),
        money(F.col("_rate"), 2, 3).alias("rate_avg"),
        money(F.col("_total") * _dec(FEE_RATE, 4, 2)).alias("order_processing_fee"),
        money(pay).alias("courier_order_sum"), money(F.col("_tips")).alias("courier_tips_sum"),
        money(pay + F.col("_tips") * _dec(TIP_SHARE, 4, 2)).alias("courier_reward_sum"))


def courier_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-order ledger; a re-run replaces the table."""
    store = job_store(spark, "courier_ledger")
    led = courier_ledger(read_table(spark, root, "delivery_docs"), read_table(spark, root, "entity_docs"),
                         read_table(spark, root, "order_docs"), per_order=True)
    return store.publish("dm_courier_ledger", led)


def courier_ledger_monthly_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Monthly ledger upserted on (courier_id, settlement_year, settlement_month)."""
    store = store or job_store(spark, "courier_ledger_monthly")
    led = courier_ledger(read_table(spark, root, "delivery_docs"), read_table(spark, root, "entity_docs"),
                         read_table(spark, root, "order_docs"), per_order=False)
    keys = ["courier_id", "settlement_year", "settlement_month"]
    return store.publish("dm_courier_ledger", merge_upsert(store.read("dm_courier_ledger"), led, keys))


DELIVERY_NOT_NULL = ["delivery_id", "courier_id", "order_id", "order_ts", "delivery_ts", "sum"]


def delivery_violations(delivery_docs: DataFrame, entity_docs: DataFrame) -> DataFrame:
    """One row per (staged delivery row, broken rule) of the delivery table's
    constraints: parse, NOT NULL, CHECK (NULL passes), UNIQUE and FK."""
    j = F.col("j")
    parsed = delivery_docs.select("id", is_json_object("object_value").alias("_ok"),
                                  parse("object_value", DELIVERY_SCHEMA).alias("j"))
    bad_parse = parsed.filter(~F.col("_ok")).select(
        "id", F.lit("parse").alias("rule"), F.lit(None).cast("string").alias("order_id"),
        F.lit(None).cast("string").alias("delivery_id"))
    ok = parsed.filter("_ok").select("id", *[j[c].alias(c) for c in
                                             ["order_id", "delivery_id", "courier_id", "order_ts", "delivery_ts",
                                              "rate", "sum", "tip_sum"]])
    rules = [not_null(c) for c in DELIVERY_NOT_NULL]
    rules += [check("check_rate", (F.col("rate") >= 1) & (F.col("rate") <= 5)), check("check_sum", F.col("sum") >= 0),
              check("check_tip_sum", F.col("tip_sum") >= 0)]
    couriers = collection_ids(entity_docs, "couriers")
    _, violations = check_constraints(ok, "id", rules, unique=[["delivery_id"]],
                                      foreign=[("courier_id", couriers, "object_id", "fk_courier")],
                                      carry=["order_id", "delivery_id"])
    return bad_parse.unionByName(violations.select("id", "rule", "order_id", "delivery_id"))


def delivery_constraint_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows go to the delivery table, violations to a reject table."""
    store = job_store(spark, "delivery_checks")
    docs = read_table(spark, root, "delivery_docs")
    violations = store.publish("dm_delivery_rejects", delivery_violations(docs, read_table(spark, root, "entity_docs")))
    valid = docs.join(violations.select("id").distinct(), "id", "left_anti")
    store.publish("dm_delivery_valid", typed_delivery(valid.withColumn("j", parse("object_value", DELIVERY_SCHEMA))))
    return violations


# --------------------------------------------------------------------------
# sales and settlement

def latest_menu_items(entity_docs: DataFrame) -> DataFrame:
    """Menu entries of each restaurant's latest parseable document."""
    latest = latest_documents(entity_docs, "restaurants", RESTAURANT_SCHEMA)
    return latest.select(F.col("object_id").alias("restaurant_id"), F.col("d.name").alias("restaurant_name"),
                         F.posexplode("d.menu").alias("pos", "m"))


def bonus_product_sums(bonus_events: DataFrame) -> DataFrame:
    """Per (order, product) the summed bonus payment and grant of every
    ``bonus_transaction`` event, repeats included."""
    ev = bonus_events.filter(F.col("event_type") == "bonus_transaction").select(
        parse("event_value", BONUS_TRANSACTION_SCHEMA).alias("b"))
    items = ev.select(F.col("b.order_id").alias("order_key"), F.explode("b.product_payments").alias("p"))
    return items.groupBy("order_key", F.col("p.product_id").alias("product_id")).agg(
        F.sum("p.bonus_payment").alias("bonus_payment"), F.sum("p.bonus_grant").alias("bonus_grant"))


def fact_product_sales(order_docs: DataFrame, entity_docs: DataFrame, bonus_events: DataFrame,
                       keep_unbonused: bool = False, orders: DataFrame | None = None) -> DataFrame:
    """Per (order, product): quantity, max price and amount of the current
    resolved orders' items that are on a latest menu, with their bonus sums.

    Both sides are aggregated before the join.  By default the bonuses are
    inner-joined, dropping sales without one; ``keep_unbonused`` keeps them
    with zero bonuses.
    """
    o = orders if orders is not None else resolved_orders(order_docs, entity_docs)
    on_menu = latest_menu_items(entity_docs).select(F.col("m._id").alias("product_id")).distinct()
    items = o.select("order_key", F.explode("order_items").alias("i")).select(
        "order_key", F.col("i.id").alias("product_id"), F.col("i.quantity").alias("quantity"),
        F.col("i.price").alias("price"))
    items = items.join(on_menu, "product_id", "left_semi")
    sales = items.groupBy("order_key", "product_id").agg(
        F.sum("quantity").cast("int").alias("count"), F.max("price").alias("price"),
        F.sum(F.col("quantity") * F.col("price")).alias("total_sum"))
    bonus = bonus_product_sums(bonus_events)
    how = "left" if keep_unbonused else "inner"
    out = sales.join(bonus, ["order_key", "product_id"], how)
    zero = F.lit(0).cast("decimal(19,5)")
    return out.select("order_key", "product_id", "count", F.col("price").cast("decimal(19,5)").alias("price"),
                      F.col("total_sum").cast("decimal(19,5)").alias("total_sum"),
                      F.coalesce(F.col("bonus_payment"), zero).cast("decimal(19,5)").alias("bonus_payment"),
                      F.coalesce(F.col("bonus_grant"), zero).cast("decimal(19,5)").alias("bonus_grant"))


def fact_product_sales_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "fact_product_sales")
    f = fact_product_sales(read_table(spark, root, "order_docs"), read_table(spark, root, "entity_docs"),
                           read_table(spark, root, "bonus_events"))
    return store.publish("fct_product_sales", f)


SETTLEMENT_KEYS = ["restaurant_id", "settlement_date"]


def settlement_report(order_docs: DataFrame, entity_docs: DataFrame, bonus_events: DataFrame) -> DataFrame:
    """Closed orders per restaurant and day: counts, totals, bonuses, a 25%
    platform fee and the restaurant's reward, rounded once at the end."""
    o = resolved_orders(order_docs, entity_docs)
    sales = fact_product_sales(order_docs, entity_docs, bonus_events, orders=o)
    closed = o.filter(F.col("final_status") == "CLOSED").select(
        "order_key", "restaurant_id", F.to_date(parse_ts("date_text", ORDER_TS_FORMAT)).alias("settlement_date"))
    names = latest_documents(entity_docs, "restaurants", RESTAURANT_SCHEMA).select(
        F.col("object_id").alias("restaurant_id"), F.col("d.name").alias("restaurant_name"))
    return settle(sales.join(closed, "order_key"), names)


def settle(sales: DataFrame, names: DataFrame) -> DataFrame:
    """Settlement rows from the sales of closed orders (with restaurant_id and settlement_date)."""
    g = sales.groupBy(*SETTLEMENT_KEYS).agg(
        F.count_distinct("order_key").alias("orders_count"), F.sum("total_sum").alias("_total"),
        F.sum("bonus_payment").alias("_bp"), F.sum("bonus_grant").alias("_bg"))
    fee = F.col("_total") * _dec(FEE_RATE, 4, 2)
    return g.join(names, "restaurant_id", "left").select(
        "restaurant_id", "restaurant_name", "settlement_date", F.col("orders_count").cast("int"),
        money(F.col("_total")).alias("orders_total_sum"), money(F.col("_bp")).alias("orders_bonus_payment_sum"),
        money(F.col("_bg")).alias("orders_bonus_granted_sum"), money(fee).alias("order_processing_fee"),
        money(F.col("_total") - F.col("_bp") - fee).alias("restaurant_reward_sum"))


def settlement_report_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Mart upserted on (restaurant_id, settlement_date)."""
    store = store or job_store(spark, "settlement_report")
    rep = settlement_report(read_table(spark, root, "order_docs"), read_table(spark, root, "entity_docs"),
                            read_table(spark, root, "bonus_events"))
    return store.publish("dm_settlement_report", merge_upsert(store.read("dm_settlement_report"), rep, SETTLEMENT_KEYS))


def order_groups(order_docs: DataFrame) -> DataFrame:
    """(object_id, restaurant_id, settlement_date) of every order version."""
    rows = order_docs.filter(is_json_object("object_value")).select(
        "object_id", parse("object_value", "restaurant struct<id:string>, date string").alias("g"))
    return rows.select("object_id", F.col("g.restaurant.id").alias("restaurant_id"),
                       F.to_date(parse_ts(F.col("g.date"), ORDER_TS_FORMAT)).alias("settlement_date")).distinct()


def settlement_delta(mart: DataFrame | None, orders_seen: DataFrame, entities_seen: DataFrame,
                     bonus_seen: DataFrame, orders_new: DataFrame, entities_new: DataFrame,
                     bonus_new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups a batch touches and their recomputed settlement rows.

    Touched groups: those of any seen version of an order that has a new
    row or a new bonus event, or whose user or restaurant has a new
    document.  They are recomputed over the seen rows of the orders that
    have a version in them; a touched group without a recomputed row no
    longer qualifies.
    """
    groups = order_groups(orders_seen)
    touched_ids = orders_new.select("object_id").unionByName(
        bonus_new.filter(F.col("event_type") == "bonus_transaction")
        .select(F.get_json_object("event_value", "$.order_id").alias("object_id"))).distinct()
    new_rest = entities_new.filter(F.col("collection") == "restaurants").select(
        F.col("object_id").alias("restaurant_id")).distinct()
    new_users = entities_new.filter(F.col("collection") == "users").select(F.col("object_id").alias("_user")).distinct()
    user_orders = (orders_seen.filter(is_json_object("object_value"))
                   .select("object_id", F.get_json_object("object_value", "$.user.id").alias("_user"))
                   .join(new_users, "_user", "left_semi").select("object_id"))
    touched = (groups.join(touched_ids.unionByName(user_orders).distinct(), "object_id", "left_semi")
               .select(*SETTLEMENT_KEYS)
               .unionByName(groups.join(new_rest, "restaurant_id", "left_semi").select(*SETTLEMENT_KEYS)))
    if mart is not None:
        touched = touched.unionByName(mart.join(new_rest, "restaurant_id", "left_semi").select(*SETTLEMENT_KEYS))
    touched = touched.distinct()
    affected_ids = groups.join(touched, SETTLEMENT_KEYS, "left_semi").select("object_id").distinct()
    o = orders_seen.join(affected_ids, "object_id", "left_semi")
    b = bonus_seen.withColumn("_oid", F.get_json_object("event_value", "$.order_id")).join(
        affected_ids.withColumnRenamed("object_id", "_oid"), "_oid", "left_semi").drop("_oid")
    full = settlement_report(o, entities_seen, b)
    return touched, full.join(touched, SETTLEMENT_KEYS, "left_semi").select(*full.columns)


def id_batches(df: DataFrame, batches: int, name: str = "batch") -> DataFrame:
    """Number the rows 1..n by id and split them into equal id-ordered
    tenths (or ``batches`` parts): batch = floor((rank-1) * batches / n) + 1."""
    n = df.count()
    ranked = global_row_number(df, ["id"], name="_rank")
    return ranked.withColumn(name, (F.floor((F.col("_rank") - 1) * batches / F.lit(max(n, 1))) + 1).cast("int")).drop("_rank")


def settlement_report_incremental_job(spark: SparkSession, root: str, batches: int = 10) -> DataFrame:
    """Feed the sources in id-ordered batches and maintain the mart after
    each; the high-water mark of every source is committed with it."""
    store = job_store(spark, "settlement_incremental")
    od = store.publish("src_order_docs", id_batches(read_table(spark, root, "order_docs"), batches))
    ed = store.publish("src_entity_docs", id_batches(read_table(spark, root, "entity_docs"), batches))
    be = store.publish("src_bonus_events", id_batches(read_table(spark, root, "bonus_events"), batches))
    path, month = store.path("dm_settlement_report") + "/rows", F.trunc("settlement_date", "month")
    mart = None
    for k in range(1, batches + 1):
        seen = [t.filter(F.col("batch") <= k).drop("batch") for t in (od, ed, be)]
        new = [t.filter(F.col("batch") == k).drop("batch") for t in (od, ed, be)]
        touched, recomputed = settlement_delta(mart, *seen, *new)
        marks = {name: t.filter(F.col("batch") <= k).agg(F.max("id")).first()[0]
                 for name, t in (("order_docs", od), ("entity_docs", ed), ("bonus_events", be))}

        touched = store.publish("touched_groups", touched)
        recomputed = store.publish("recomputed_groups", recomputed.withColumn("month", month))
        mart = replace_rows(recomputed, touched, path, "month").drop("month")
        store.save_mark("dm_settlement_report", {"batch": k, "high_water": marks})
    return mart


# --------------------------------------------------------------------------
# other marts and loads

def order_sources(order_docs: DataFrame, delivery_docs: DataFrame, bonus_events: DataFrame) -> DataFrame:
    """Compare what the order, courier and bonus systems know of each order.

    Every source row becomes one tagged row, and a single aggregate per order
    counts them and picks the documents that decide: the order's newest, the
    delivery's first.
    """
    o, d = parse("object_value", ORDER_SCHEMA), parse("object_value", DELIVERY_SCHEMA)
    typed = is_json_object("object_value")
    tagged = order_docs.filter("object_type = 'order'").select(
        F.col("object_id").alias("order_id"), F.lit("order").alias("source"),
        F.when(typed, F.struct("update_ts", "id", o["final_status"].alias("status"), o["cost"].alias("cost"))).alias("o"))
    tagged = tagged.unionByName(delivery_docs.select(
        F.col("object_id").alias("order_id"), F.lit("delivery").alias("source"),
        F.when(typed, F.struct("id", d["sum"].alias("sum"))).alias("d")), allowMissingColumns=True)
    bonus = bonus_events.filter((F.col("event_type") == "bonus_transaction") & is_json_object("event_value")).select(
        parse("event_value", "order_id string")["order_id"].alias("order_id"), F.lit("bonus").alias("source"))
    tagged = tagged.unionByName(bonus.filter("order_id IS NOT NULL"), allowMissingColumns=True)
    rows = [F.count_if(F.col("source") == s).alias(f"{s}_rows") for s in ("order", "delivery", "bonus")]
    g = tagged.groupBy("order_id").agg(*rows, F.max("o").alias("o"), F.min("d").alias("d"))
    cost, total = F.col("o.cost"), F.col("d.sum")
    return g.select("order_id", "order_rows", "delivery_rows", "bonus_rows", F.col("o.status").alias("order_status"),
                    cost.alias("order_cost"), total.alias("delivery_sum"),
                    (total - cost).cast("decimal(14,2)").alias("amount_difference"))


def order_source_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile all orders of the three systems under ``root``."""
    return order_sources(*(read_table(spark, root, name) for name in ("order_docs", "delivery_docs", "bonus_events")))


def user_surrogate_keys(entity_docs: DataFrame, cutoff: str = "2024-01-01") -> tuple[DataFrame, DataFrame]:
    """Two loads of the user key table; returns (after load 1, after load 2).

    first_seen is the smallest update_ts of a user's rows (NULL counts as
    latest).  Load 1 numbers users first seen before ``cutoff``; load 2
    keeps those ids and numbers the rest after them, in (first_seen, id)
    order.
    """
    users = (entity_docs.filter(F.col("collection") == "users").groupBy(F.col("object_id").alias("user_id"))
             .agg(F.min("update_ts").alias("first_seen")))
    order = [F.col("first_seen").asc_nulls_last(), F.col("user_id")]
    load1 = assign_surrogate_keys(None, users.filter(F.col("first_seen") < F.lit(cutoff).cast("timestamp_ntz")),
                                  ["user_id"], order)
    return load1, users


def user_surrogate_keys_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "user_keys")
    load1, users = user_surrogate_keys(read_table(spark, root, "entity_docs"))
    dim = store.publish("dm_user_keys", load1.select("user_id", "id", "first_seen"), meta={"load": 1})
    dim2 = assign_surrogate_keys(dim, users, ["user_id"], [F.col("first_seen").asc_nulls_last(), F.col("user_id")])
    return store.publish("dm_user_keys", dim2.select("user_id", "id", "first_seen"), meta={"load": 2})


def restaurant_monthly_revenue_change(order_docs: DataFrame) -> DataFrame:
    """Monthly closed-order revenue per restaurant, the previous month that
    has revenue, and the percentage change from unrounded sums."""
    cur = current_orders(order_docs).select(
        F.col("o.restaurant.id").alias("restaurant_id"), F.col("o.final_status").alias("status"),
        F.col("o.cost").alias("cost"), F.trunc(F.to_date(parse_ts(F.col("o.date"), ORDER_TS_FORMAT)), "month").alias("month"))
    g = (cur.filter((F.col("status") == "CLOSED") & F.col("cost").isNotNull() & F.col("restaurant_id").isNotNull())
         .groupBy("restaurant_id", "month").agg(F.sum("cost").alias("revenue")))
    w = Window.partitionBy("restaurant_id").orderBy("month")
    g = g.withColumn("prev_revenue", F.lag("revenue").over(w))
    pct = F.when(F.col("prev_revenue") != 0,
                 (F.col("revenue") - F.col("prev_revenue")) * 100 / F.col("prev_revenue"))
    return g.select("restaurant_id", "month", F.col("revenue").cast("decimal(18,2)"),
                    F.col("prev_revenue").cast("decimal(18,2)"), money(pct, 2, 10).alias("change_pct"))


def restaurant_monthly_revenue_change_job(spark: SparkSession, root: str) -> DataFrame:
    return restaurant_monthly_revenue_change(read_table(spark, root, "order_docs"))


def current_menu(entity_docs: DataFrame) -> DataFrame:
    """One row per entry of each restaurant's current (latest parseable) menu."""
    return latest_menu_items(entity_docs).select(
        "restaurant_id", "restaurant_name", "pos", F.col("m._id").alias("item_id"), F.col("m.name").alias("item_name"),
        F.col("m.price").alias("price"), F.col("m.category").alias("category"))


def largest_menu_category(entity_docs: DataFrame, category: str = "Пицца") -> DataFrame:
    """Restaurants whose current menu has the most distinct items of a
    category, ties kept; nothing when no menu has one."""
    counts = (current_menu(entity_docs).filter(F.col("category") == category)
              .groupBy("restaurant_id", "restaurant_name").agg(F.count_distinct("item_id").alias("item_count")))
    return max_with_ties(counts, "item_count").filter(F.col("item_count") >= 1)


def largest_menu_category_job(spark: SparkSession, root: str) -> DataFrame:
    return largest_menu_category(read_table(spark, root, "entity_docs"))


def priciest_menu_item(entity_docs: DataFrame, category: str = "Пицца") -> DataFrame:
    """Per restaurant, its dearest current-menu item(s) of a category, price
    rounded to a whole number."""
    items = current_menu(entity_docs).filter(F.col("category") == category)
    top = items.groupBy("restaurant_id").agg(F.max("price").alias("_max"))
    hit = items.join(top, "restaurant_id").filter(F.col("price") == F.col("_max"))
    hit = latest_by_key(hit, ["restaurant_id", "item_id"], [-F.col("pos")])
    return hit.select("restaurant_id", "restaurant_name", "item_id", "item_name",
                      F.round("price", 0).cast("int").alias("price"))


def priciest_menu_item_job(spark: SparkSession, root: str) -> DataFrame:
    return priciest_menu_item(read_table(spark, root, "entity_docs"))


def reprice_menu_items(entity_docs: DataFrame, category: str = "Напитки", fragment: str = "latte",
                       factor: str = "1.2") -> tuple[DataFrame, DataFrame]:
    """Raise the price of matching items (category, case-insensitive name
    fragment) in each restaurant's current document.

    Returns (changed items with old and new price, rewritten documents).
    """
    latest = latest_documents(entity_docs, "restaurants", RESTAURANT_SCHEMA)
    f = F.lit(factor).cast("decimal(6,3)")
    frag = fragment.lower()

    def hit(m: Column) -> Column:
        return (m["category"] == F.lit(category)) & F.coalesce(F.lower(m["name"]).contains(frag), F.lit(False))

    def raised(m: Column) -> Column:
        value = lambda name, kind: F.try_variant_get(m[name], "$", kind)
        price = F.round(value("price", "decimal(14,2)") * f, 2).cast("decimal(14,2)")
        wanted = (value("category", "string") == category) & F.lower(value("name", "string")).contains(frag) & price.isNotNull()
        return F.when(wanted, F.transform_values(m, lambda k, v: F.when(k == "price", price.cast("variant")).otherwise(v))).otherwise(m)

    docs = latest.select("object_id", "id", "update_ts", edit_json_items("object_value", "menu", raised).alias("object_value"))
    items = latest.select(F.col("object_id").alias("restaurant_id"), F.posexplode("d.menu").alias("pos", "m"))
    changed = items.filter(hit(F.col("m"))).select(
        "restaurant_id", "pos", F.col("m._id").alias("item_id"), F.col("m.name").alias("item_name"),
        F.col("m.price").cast("decimal(14,2)").alias("old_price"),
        F.round(F.col("m.price") * f, 2).cast("decimal(14,2)").alias("new_price"))
    changed = latest_by_key(changed, ["restaurant_id", "item_id"], [-F.col("pos")]).drop("pos")
    return changed, docs


def reprice_menu_item_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "reprice_menu")
    changed, docs = reprice_menu_items(read_table(spark, root, "entity_docs"))
    store.publish("restaurant_docs", docs)
    return changed.select("restaurant_id", "item_id", "item_name", "old_price", "new_price")


def order_incremental_batches_job(spark: SparkSession, root: str, limit: int = 10_000,
                                  store: TableStore | None = None) -> DataFrame:
    """Capped incremental loads with a (update_ts, id) cursor until caught up.

    The cursor is saved after the batch it covers, so a run that was stopped
    resumes after its last batch; a batch merged twice changes nothing.
    """
    from martworks.operators.loading import incremental_batch

    store = store or job_store(spark, "order_batches")
    columns = ["object_id", "id", "update_ts", "object_value"]
    path = store.path("stg_orders") + "/rows"
    meta = store.meta("stg_orders")
    cursor, done = meta.get("cursor"), int(meta.get("batch_no", 0))
    last = None if cursor is None else [F.lit(cursor[0]).cast("timestamp_ntz"), int(cursor[1])]
    new = incremental_batch(read_table(spark, root, "order_docs").select(*columns), ["update_ts", "id"], last)
    # sorted once into one folder per batch, so that no batch reads the rows of another
    waiting = global_row_number(new, ["update_ts", "id"], "_seq").withColumn(
        "batch_no", (F.floor((F.col("_seq") - 1) / limit) + done + 1).cast("int")).drop("_seq")
    waiting = store.publish("waiting", waiting.repartitionByRange("batch_no"), partition_by=["batch_no"])
    tops = waiting.groupBy("batch_no").agg(F.max(F.struct("update_ts", "id")).alias("c")).orderBy("batch_no").collect()
    for batch_no, top in tops:
        reached = [str(top["update_ts"]), int(top["id"])] if top["update_ts"] is not None else None
        batch = waiting.filter(F.col("batch_no") == batch_no).select(*columns)
        latest_by_key(batch.coalesce(1), ["object_id"], ["update_ts", "id"]).write.mode("overwrite").parquet(f"{path}/batch_no={batch_no}")
        store.save_mark("stg_orders", {"cursor": reached, "batch_no": batch_no})
    staged = read_partitions(spark, path, waiting.select(*columns, "batch_no"))
    return latest_by_key(staged, ["object_id"], ["update_ts", "id", -F.col("batch_no")]).select(*columns, "batch_no")
