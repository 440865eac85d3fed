"""Geo analytics over the geo-tagged event lake.

``geo_events`` (event struct, event_type, lat, lon, date) is enriched once
with its nearest city; the user, zone and friend marts all read the
enriched events.  Marts are written partitioned by load date, and a re-run
replaces only the dates it writes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions.dates import iso_week_monday, parse_ts, parse_ts_micros
from martworks.functions.geo import parse_decimal_comma
from martworks.operators.geo import nearby_pairs, nearest_point
from martworks.operators.relational import latest_by_key
from martworks.sources.files import read_parquet, read_table, write_partitioned
from martworks.sources.partitions import replace_rows
from martworks.sources.store import TableStore, job_store

EVENT_TYPES = ["message", "reaction", "subscription", "user"]
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def city_points(cities: DataFrame) -> DataFrame:
    """Cities as reference points; coordinates use a decimal comma and ties
    go to the smaller numeric id."""
    return cities.select(F.col("id").try_cast("long").alias("order_key"), "id", F.col("city").alias("name"),
                         parse_decimal_comma("lat").alias("lat"), parse_decimal_comma("lng").alias("lon"))


def enrich_nearest_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Every event with city_id and city of its nearest city."""
    out = nearest_point(events, city_points(cities))
    return out.select("event", "event_type", "lat", "lon", "city_id", "city", "date")


def write_by_date(df: DataFrame, path: str, date_col: str = "date") -> DataFrame:
    """Replace the date partitions present in ``df`` and read the table back."""
    write_partitioned(df, path, date_col=date_col)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def geo_events_nearest_city_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "geo_events")
    enriched = enrich_nearest_city(read_table(spark, root, "geo_events"), read_table(spark, root, "geo_cities"))
    out = write_by_date(enriched, store.path("geo_events_enriched"))
    return out.select("event", "event_type", "lat", "lon", "city_id", "city", "date")


def user_geo_mart(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per sender: current city and time (last message), home city (most
    events, NULL city counted, ties to the latest) and the whole route.

    Route lists are built with a partial ``collect_list`` and sorted once per
    user; the home city is chosen from per-(user, city) counts.  Events at
    the same time and id are ordered by city, so the result is
    deterministic.  With ``by``, for instance the load date, each of its
    values has a mart of its own.
    """
    keys = [*by, "user_id"]
    e = (enriched.filter(F.col("event.message_from").isNotNull())
         .select(F.col("event.message_from").alias("user_id"), F.col("event.message_id").alias("mid"),
                 parse_ts_micros(F.col("event.message_ts")).alias("ts"), "city", "city_id", *by)
         .filter(F.col("ts").isNotNull()))
    order = F.struct("ts", "mid", "city", "city_id")
    last = e.groupBy(*keys).agg(
        F.max_by(F.struct("city", "ts", "city_id"), order).alias("last"),
        F.sort_array(F.collect_list(F.struct("ts", "mid", "city"))).alias("route"))
    counts = e.groupBy(*keys, "city").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("ts", "mid")).alias("latest"))
    home = counts.groupBy(*keys).agg(F.max_by("city", F.struct("n", "latest", "city")).alias("home_city"))
    travel = F.filter(F.transform("route", lambda r: r["city"]), lambda c: c.isNotNull())
    return (last.join(home, keys)
            .select("user_id", F.col("last.city").alias("act_city"), F.col("last.ts").alias("local_time"),
                    "home_city", travel.alias("travel_array"), *by, F.col("last.city_id").alias("act_city_id"))
            .withColumn("travel_count", F.size("travel_array").cast("int")))


def _load_date(df: DataFrame, date_col: str = "date"):
    return df.agg(F.max(date_col)).first()[0]


def user_geo_mart_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "user_geo_mart")
    events = read_table(spark, root, "geo_events")
    enriched = enrich_nearest_city(events, read_table(spark, root, "geo_cities"))
    mart = user_geo_mart(enriched).withColumn("date", F.lit(_load_date(events)).cast("date"))
    return write_by_date(mart, store.path("users_geo_mart")).drop("date", "act_city_id")


def _month_week(dt_text) -> tuple:
    ts = parse_ts(dt_text, DATETIME_FORMAT)
    return F.month(ts), F.weekofyear(ts)


def zone_activity_as_written(enriched: DataFrame, events: DataFrame) -> DataFrame:
    """The zone mart in its compatibility form: events with a city paired with
    every event of the same sender, counted by the partner's type, month and
    week (no year).

    The pairs are never built: per sender, the number of zone events times
    the number of partner events per (type, month) or (type, week) gives the
    same counts, so a sender with a tenth of all events costs one small
    multiply instead of a quadratic self-join.
    """
    e = enriched.filter(F.col("city_id").isNotNull()).select(F.col("event.message_from").alias("s"),
                                                            F.col("city_id").alias("zone_id"))
    e_cnt = e.groupBy("s", "zone_id").agg(F.count(F.lit(1)).alias("ne"))
    m, w = _month_week(F.col("event.datetime"))
    a = events.filter(F.col("event.message_from").isNotNull()).select(
        F.col("event.message_from").alias("s"), "event_type", m.alias("month"), w.alias("week"))
    partnered = e_cnt.filter(F.col("s").isNotNull())
    a_m = a.groupBy("s", "event_type", "month").agg(F.count(F.lit(1)).alias("na"))
    a_w = a.groupBy("s", "event_type", "week").agg(F.count(F.lit(1)).alias("na"))
    pm = partnered.join(a_m, "s").groupBy("zone_id", "month", "event_type").agg(F.sum(F.col("ne") * F.col("na")).alias("c"))
    pw = partnered.join(a_w, "s").groupBy("zone_id", "week", "event_type").agg(F.sum(F.col("ne") * F.col("na")).alias("c"))
    lonely = e_cnt.filter(F.col("s").isNull()).select("zone_id").distinct()
    months = pm.select("zone_id", "month").unionByName(lonely.select("zone_id", F.lit(None).cast("int").alias("month")))
    weeks = pw.select("zone_id", "week").unionByName(lonely.select("zone_id", F.lit(None).cast("int").alias("week")))
    months = months.select("zone_id", F.coalesce("month", F.lit(0)).alias("month")).distinct()
    weeks = weeks.select("zone_id", F.coalesce("week", F.lit(0)).alias("week")).distinct()
    mc = (pm.withColumn("month", F.coalesce("month", F.lit(0))).groupBy("zone_id", "month")
          .pivot("event_type", EVENT_TYPES).agg(F.sum("c")))
    wc = (pw.withColumn("week", F.coalesce("week", F.lit(0))).groupBy("zone_id", "week")
          .pivot("event_type", EVENT_TYPES).agg(F.sum("c")))
    mc = mc.select("zone_id", "month", *[F.col(t).alias(f"month_{t}") for t in EVENT_TYPES])
    wc = wc.select("zone_id", "week", *[F.col(t).alias(f"week_{t}") for t in EVENT_TYPES])
    rows = months.join(weeks, "zone_id").join(mc, ["zone_id", "month"], "left").join(wc, ["zone_id", "week"], "left")
    return rows.select(F.col("month").cast("int"), F.col("week").cast("int"), "zone_id",
                       *[F.coalesce(F.col(f"week_{t}"), F.lit(0)).cast("bigint").alias(f"week_{t}") for t in EVENT_TYPES],
                       *[F.coalesce(F.col(f"month_{t}"), F.lit(0)).cast("bigint").alias(f"month_{t}") for t in EVENT_TYPES])


def zone_activity_mart_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "zone_mart")
    events = read_table(spark, root, "geo_events")
    enriched = enrich_nearest_city(events, read_table(spark, root, "geo_cities"))
    mart = zone_activity_as_written(enriched, events).withColumn("date", F.lit(_load_date(events)).cast("date"))
    return write_by_date(mart, store.path("zone_mart")).drop("date")


def zone_activity_per_event(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each event counted once: per zone, month and ISO week inside the
    month (a week crossing a month end is split), with the month's totals
    repeated on each of its weeks."""
    ts = parse_ts(F.col("event.datetime"), DATETIME_FORMAT)
    e = (enriched.filter(F.col("city_id").isNotNull()).select(F.col("city_id").alias("zone_id"), "event_type",
                                                             ts.alias("ts"), *by)
         .filter(F.col("ts").isNotNull())
         .select(*by, "zone_id", "event_type", F.trunc(F.to_date("ts"), "month").alias("month"),
                 iso_week_monday(F.col("ts")).alias("week")))
    wk = e.groupBy(*by, "zone_id", "month", "week").agg(
        *[F.count_if(F.col("event_type") == t).alias(f"week_{t}") for t in EVENT_TYPES])
    mo = e.groupBy(*by, "zone_id", "month").agg(
        *[F.count_if(F.col("event_type") == t).alias(f"month_{t}") for t in EVENT_TYPES])
    return wk.join(mo, [*by, "zone_id", "month"]).select(
        *by, "zone_id", "month", "week", *[F.col(f"week_{t}").cast("bigint") for t in EVENT_TYPES],
        *[F.col(f"month_{t}").cast("bigint") for t in EVENT_TYPES])


def zone_activity_per_event_job(spark: SparkSession, root: str) -> DataFrame:
    enriched = enrich_nearest_city(read_table(spark, root, "geo_events"), read_table(spark, root, "geo_cities"))
    return zone_activity_per_event(enriched)


def latest_positions(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each sender's latest located event: greatest datetime, then message
    id (NULL lowest), then smaller lat and lon."""
    e = enriched.filter(F.col("event.message_from").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    e = e.select(F.col("event.message_from").alias("user_id"), F.col("event.datetime").alias("datetime"),
                 F.col("event.message_id").alias("mid"), "lat", "lon", "city_id", *by)
    return latest_by_key(e, [*by, "user_id"], [F.col("datetime"), F.col("mid"), -F.col("lat"), -F.col("lon")])


def friend_recommendations(enriched: DataFrame, events: DataFrame, radius_km: float = 1.0, by: Sequence[str] = ()) -> DataFrame:
    """Pairs of subscribers of a common channel whose latest positions lie
    within ``radius_km``; zone and times come from the left user."""
    subs = (events.filter(F.col("event_type") == "subscription")
            .select(F.col("event.subscription_channel").alias("channel"), F.col("event.subscription_user").alias("user_id"), *by)
            .filter(F.col("channel").isNotNull() & F.col("user_id").isNotNull()).distinct())
    points = subs.join(latest_positions(enriched, by), [*by, "user_id"]).withColumn("group", F.struct("channel", *by))
    pairs = nearby_pairs(points, "group", "user_id", radius_km)
    return (pairs.select(F.col("left_user_id").alias("user_left"), F.col("right_user_id").alias("user_right"),
                         F.col("left_datetime").alias("processed_dttm"), F.col("left_city_id").alias("zone_id"),
                         F.col("left_datetime").alias("local_time"), *[F.col(f"left_{c}").alias(c) for c in by])
            .dropDuplicates([*by, "user_left", "user_right"]))


def friend_recommendations_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "friend_recs")
    events = read_table(spark, root, "geo_events")
    enriched = enrich_nearest_city(events, read_table(spark, root, "geo_cities"))
    mart = friend_recommendations(enriched, events).withColumn("date", F.lit(_load_date(events)).cast("date"))
    return write_by_date(mart, store.path("friends_mart")).drop("date")


def run_dates(store: TableStore, lake: str, cities: DataFrame, dates: Sequence[dt.date]) -> dict[str, DataFrame]:
    """The daily geo job for some load dates, each on its own events.

    Only the partitions of these dates are read from the lake.  The dates go
    through together, every mart keyed by the date, which gives the same as one
    run per date in any order.  Their enriched events and marts replace the
    stored ones; a date without events any more ends up empty.  Returns the
    stored events, users, zones and friends of all dates.
    """
    spark = store.spark
    days = spark.createDataFrame([(d,) for d in dates], "date date")
    events = read_parquet(spark, lake, dates)
    enriched = store.publish("new_events", enrich_nearest_city(events, cities))
    marts = {
        "events": enriched,
        "users": user_geo_mart(enriched, ["date"]),
        "zones": zone_activity_per_event(enriched, ["date"]),
        "friends": friend_recommendations(enriched, events, by=["date"]),
    }
    new = {name: rows if name == "events" else store.publish(f"new_{name}", rows) for name, rows in marts.items()}
    return {name: replace_rows(rows, days, store.path(f"{name}/rows"), "date") for name, rows in new.items()}


def city_summary(events: DataFrame, users: DataFrame, friends: DataFrame) -> DataFrame:
    """Per load date and city its events, the users last seen there and the friend pairs found."""
    found = events.filter("city_id IS NOT NULL").groupBy("date", "city_id").agg(F.min("city").alias("city"), F.count("*").alias("events_count"))
    active = users.groupBy("date", F.col("act_city_id").alias("city_id")).agg(F.count("*").alias("active_users"))
    pairs = friends.groupBy("date", F.col("zone_id").alias("city_id")).agg(F.count("*").alias("friend_pairs"))
    return found.join(active, ["date", "city_id"], "left").join(pairs, ["date", "city_id"], "left").fillna(0, ["active_users", "friend_pairs"])


def geo_daily_run_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Lay the events out by load date and run the daily job for every date."""
    store = store or job_store(spark, "geo_daily")
    events = write_by_date(read_table(spark, root, "geo_events"), store.path("lake"))
    dates = [r[0] for r in events.select("date").distinct().collect()]
    marts = run_dates(store, store.path("lake"), read_table(spark, root, "geo_cities"), dates)
    return city_summary(marts["events"], marts["users"], marts["friends"])
