"""Social network: staging of four source files, a Data Vault over them
and the group conversion reports.

Sources: ``chat_users``, ``chat_groups``, ``dialogs`` (one row per
message) and ``group_log`` (membership events).  Hubs: users, groups,
dialogs.  Links: admins, groups_dialogs, user_message, user_group_activity.
Satellites: admins, group_name, group_private_status, dialog_info,
user_socdem, user_chatinfo, auth_history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.functions import money
from martworks.functions.text import null_tokens
from martworks.operators.relational import global_row_number
from martworks.operators.vault import (
    load_event_satellite, load_hub, load_link, load_satellite)
from martworks.sources.files import check_files
from martworks.sources.store import TableStore, job_store

SOURCE_SCHEMAS = {
    "chat_users": "id bigint, chat_name string, registration_dt timestamp_ntz, country string, age int",
    "chat_groups": "id bigint, admin_id bigint, group_name string, registration_dt timestamp_ntz, is_private boolean",
    "dialogs": "message_id bigint, message_ts timestamp_ntz, message_from bigint, message_to bigint, "
               "message string, message_group bigint",
    "group_log": "group_id bigint, user_id bigint, user_id_from bigint, event string, datetime timestamp_ntz",
}
FIRST_KEY = {"chat_users": "id", "chat_groups": "id", "dialogs": "message_id", "group_log": "group_id"}
LOAD_SRC = "s3"
NO_GROUP = -1


def clean_chat_users(users: DataFrame) -> DataFrame:
    """Trim names and countries, turn '' and 'null' (any case) into NULL and
    write countries with a capital first letter per word."""
    country = null_tokens("country")
    return users.select("id", null_tokens("chat_name").alias("chat_name"), "registration_dt",
                        F.initcap(country).alias("country"), "age")


def chat_users_clean_job(spark: SparkSession, root: str) -> DataFrame:
    return clean_chat_users(spark.read.parquet(f"{root.rstrip('/')}/chat_users.parquet"))


def stage_sources(spark: SparkSession, root: str, store: TableStore, counts: bool = True) -> DataFrame | None:
    """Check the four files, then stage each with its declared schema,
    hash-distributed and sorted on its first key; adaptive execution sizes
    the tasks.  Returns one row per
    source with the rows read and staged (``counts=False`` skips the two
    counting passes when only the staged tables are needed)."""
    paths = {name: f"{root.rstrip('/')}/{name}.parquet" for name in SOURCE_SCHEMAS}
    frames = check_files(spark, paths, lambda p: spark.read.schema(
        SOURCE_SCHEMAS[p.rsplit("/", 1)[-1][: -len(".parquet")]]).parquet(p))
    stats = []
    for name, df in frames.items():
        key = FIRST_KEY[name]
        staged = store.publish(f"stg_{name}", df.repartition(key), sort_within=[key])
        if counts:
            stats.append((name, df.count(), staged.count()))
    return spark.createDataFrame(stats, "source string, rows_read bigint, rows_staged bigint") if counts else None


def social_stage_files_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_sources(spark, root, job_store(spark, "social_stage"))


def _known(df: DataFrame, col: str, ids: DataFrame) -> DataFrame:
    return df.join(ids.select(F.col("id").alias(col)), col, "left_semi")


def vault_hubs(users: DataFrame, groups: DataFrame, dialogs: DataFrame, hubs: dict | None = None,
               load_dt=None) -> dict[str, DataFrame]:
    """Hubs of users, groups and dialogs keyed by their ids."""
    hubs = hubs or {}
    return {
        "h_users": load_hub(hubs.get("h_users"), users.select(F.col("id").alias("user_id"), "registration_dt"),
                            "users", "user_id", ["registration_dt"], load_dt),
        "h_groups": load_hub(hubs.get("h_groups"), groups.select(F.col("id").alias("group_id"), "registration_dt"),
                             "groups", "group_id", ["registration_dt"], load_dt),
        "h_dialogs": load_hub(hubs.get("h_dialogs"), dialogs.select("message_id", F.col("message_ts").alias("registration_dt")),
                              "dialogs", "message_id", ["registration_dt"], load_dt),
    }


def hub_rows(hubs: dict[str, DataFrame]) -> DataFrame:
    parts = [("h_users", "users", "user_id"), ("h_groups", "groups", "group_id"), ("h_dialogs", "dialogs", "message_id")]
    out = None
    for table, hub, key in parts:
        df = hubs[table].select(F.lit(hub).alias("hub"), F.col(key).alias("business_key"), "hk", "registration_dt",
                                "load_src")
        out = df if out is None else out.unionByName(df)
    return out


def vault_links(users: DataFrame, groups: DataFrame, dialogs: DataFrame, group_log: DataFrame,
                links: dict | None = None, load_dt=None) -> dict[str, DataFrame]:
    """The four links; unknown users drop a row, a message outside any known
    group is linked to group -1."""
    links = links or {}
    admins = _known(groups.select(F.col("id").alias("group_id"), F.col("admin_id").alias("user_id")), "user_id", users)
    gd = dialogs.select("message_id", "message_group").join(
        groups.select(F.col("id").alias("message_group"), F.lit(True).alias("_known")), "message_group", "left")
    gd = gd.select("message_id", F.when(F.col("_known"), F.col("message_group")).otherwise(F.lit(NO_GROUP))
                   .cast("bigint").alias("group_id"))
    um = _known(dialogs.select(F.col("message_from").alias("user_id"), "message_id"), "user_id", users)
    uga = _known(_known(group_log.select("user_id", "group_id"), "user_id", users), "group_id", groups)
    return {
        "l_admins": load_link(links.get("l_admins"), admins, ("groups", "group_id"), ("users", "user_id"), load_dt),
        "l_groups_dialogs": load_link(links.get("l_groups_dialogs"), gd, ("dialogs", "message_id"),
                                      ("groups", "group_id"), load_dt),
        "l_user_message": load_link(links.get("l_user_message"), um, ("users", "user_id"), ("dialogs", "message_id"),
                                    load_dt),
        "l_user_group_activity": load_link(links.get("l_user_group_activity"), uga, ("users", "user_id"),
                                           ("groups", "group_id"), load_dt),
    }


LINK_COLUMNS = {"l_admins": ("admins", "group_id", "user_id"),
                "l_groups_dialogs": ("groups_dialogs", "message_id", "group_id"),
                "l_user_message": ("user_message", "user_id", "message_id"),
                "l_user_group_activity": ("user_group_activity", "user_id", "group_id")}


def link_rows(links: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table, (name, left, right) in LINK_COLUMNS.items():
        df = links[table].select(F.lit(name).alias("link"), F.col(left).alias("left_key"), F.col(right).alias("right_key"))
        out = df if out is None else out.unionByName(df)
    return out


def vault_user_satellites(users: DataFrame, sats: dict | None = None, load_dt=None) -> dict[str, DataFrame]:
    """Socio-demographic and chat-info satellites; the first value stays."""
    sats = sats or {}
    u = users.select(F.col("id").alias("user_id"), "chat_name", "country", "age")
    return {
        "s_user_socdem": load_satellite(sats.get("s_user_socdem"), u, "user_id", ["country", "age"], "first", load_dt),
        "s_user_chatinfo": load_satellite(sats.get("s_user_chatinfo"), u, "user_id", ["chat_name"], "first", load_dt),
    }


def vault_group_satellites(users: DataFrame, groups: DataFrame, sats: dict | None = None,
                           load_dt=None) -> dict[str, DataFrame]:
    """Group name, privacy and admin satellites; a group's admin satellite
    is dated from the group's registration."""
    sats = sats or {}
    g = groups.select(F.col("id").alias("group_id"), "group_name", "is_private", "admin_id", "registration_dt")
    known = users.select(F.col("id").alias("admin_id"), F.lit(True).alias("is_admin"))
    adm = g.join(known, "admin_id", "left").select(
        "group_id", "admin_id", "is_admin", F.when(F.col("is_admin"), F.col("registration_dt")).alias("admin_from"))
    return {
        "s_group_name": load_satellite(sats.get("s_group_name"), g, "group_id", ["group_name"], "first", load_dt),
        "s_group_private_status": load_satellite(sats.get("s_group_private_status"), g, "group_id", ["is_private"],
                                                 "first", load_dt),
        "s_admins": load_satellite(sats.get("s_admins"), adm, "group_id", ["admin_id", "is_admin", "admin_from"],
                                   "first", load_dt),
    }


def group_satellite_rows(sats: dict[str, DataFrame]) -> DataFrame:
    return (sats["s_group_name"].select("group_id", "group_name")
            .join(sats["s_group_private_status"].select("group_id", "is_private"), "group_id")
            .join(sats["s_admins"].select("group_id", "admin_id", "is_admin", "admin_from", "load_src"), "group_id"))


def auth_history_events(users: DataFrame, groups: DataFrame, group_log: DataFrame) -> DataFrame:
    """Distinct (user, group, event, time) of known users and groups, with
    the smallest inviting user."""
    g = _known(_known(group_log, "user_id", users), "group_id", groups)
    return g.groupBy("user_id", "group_id", "event", F.col("datetime").alias("event_dt")).agg(
        F.min("user_id_from").alias("user_id_from"))


def vault_auth_history(users: DataFrame, groups: DataFrame, group_log: DataFrame, sat: DataFrame | None = None,
                       load_dt=None) -> DataFrame:
    """Membership events; only unseen (link, event, time) keys are inserted."""
    ev = auth_history_events(users, groups, group_log)
    return load_event_satellite(sat, ev, ["user_id", "group_id", "event", "event_dt"], ["user_id_from"], load_dt)


def dialog_info(dialogs: DataFrame, sat: DataFrame | None = None, load_dt=None) -> DataFrame:
    d = dialogs.select("message_id", "message_ts", "message_from", "message_to", "message", "message_group")
    return load_satellite(sat, d, "message_id", ["message_ts", "message_from", "message_to", "message",
                                                 "message_group"], "first", load_dt)


def _read_staged(store: TableStore) -> tuple[DataFrame, ...]:
    return tuple(store.read(f"stg_{n}") for n in ("chat_users", "chat_groups", "dialogs", "group_log"))


def _run_stamp(spark: SparkSession):
    return spark.range(1).select(F.localtimestamp()).first()[0]


def vault_hubs_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "vault_hubs")
    stage_sources(spark, root, store, counts=False)
    users, groups, dialogs, _ = _read_staged(store)
    hubs = {n: store.publish(n, df) for n, df in vault_hubs(users, groups, dialogs, load_dt=_run_stamp(spark)).items()}
    return hub_rows(hubs)


def vault_links_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "vault_links")
    stage_sources(spark, root, store, counts=False)
    users, groups, dialogs, log = _read_staged(store)
    links = {n: store.publish(n, df) for n, df in vault_links(users, groups, dialogs, log, load_dt=_run_stamp(spark)).items()}
    return link_rows(links)


def vault_user_satellites_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "vault_user_sats")
    stage_sources(spark, root, store, counts=False)
    users = store.read("stg_chat_users")
    sats = {n: store.publish(n, df) for n, df in vault_user_satellites(users, load_dt=_run_stamp(spark)).items()}
    return (sats["s_user_chatinfo"].select("user_id", "chat_name")
            .join(sats["s_user_socdem"].select("user_id", "country", "age", "load_src"), "user_id"))


def vault_group_satellites_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "vault_group_sats")
    stage_sources(spark, root, store, counts=False)
    users, groups = store.read("stg_chat_users"), store.read("stg_chat_groups")
    sats = {n: store.publish(n, df) for n, df in vault_group_satellites(users, groups, load_dt=_run_stamp(spark)).items()}
    return group_satellite_rows(sats)


def vault_auth_history_job(spark: SparkSession, root: str) -> DataFrame:
    store = job_store(spark, "vault_auth_history")
    stage_sources(spark, root, store, counts=False)
    users, groups, _, log = _read_staged(store)
    sat = store.publish("s_auth_history", vault_auth_history(users, groups, log, load_dt=_run_stamp(spark)))
    return sat.select("user_id", "group_id", "event", "event_dt", "user_id_from")


def social_vault_load_job(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Stage the four files, then hubs, links and satellites in dependency
    order; a second run over the same files inserts nothing.  Returns the
    row count of every vault table."""
    store = store or job_store(spark, "social_vault")
    stage_sources(spark, root, store, counts=False)
    users, groups, dialogs, log = _read_staged(store)
    load_dt = _run_stamp(spark)
    tables: dict[str, DataFrame] = {}
    for n, df in vault_hubs(users, groups, dialogs, {k: store.read(k) for k in ("h_users", "h_groups", "h_dialogs")},
                            load_dt).items():
        tables[n] = store.publish(n, df)
    for n, df in vault_links(users, groups, dialogs, log, {k: store.read(k) for k in LINK_COLUMNS}, load_dt).items():
        tables[n] = store.publish(n, df)
    user_sats = vault_user_satellites(users, {k: store.read(k) for k in ("s_user_socdem", "s_user_chatinfo")}, load_dt)
    group_sats = vault_group_satellites(users, groups, {k: store.read(k) for k in
                                                        ("s_group_name", "s_group_private_status", "s_admins")}, load_dt)
    for n, df in {**user_sats, **group_sats}.items():
        tables[n] = store.publish(n, df)
    tables["s_dialog_info"] = store.publish("s_dialog_info", dialog_info(dialogs, store.read("s_dialog_info"), load_dt))
    tables["s_auth_history"] = store.publish(
        "s_auth_history", vault_auth_history(users, groups, log, store.read("s_auth_history"), load_dt))
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "vault_table string, row_count bigint")


def added_users(group_log: DataFrame, users: DataFrame) -> DataFrame:
    return _known(group_log.filter(F.col("event") == "add"), "user_id", users)


def group_authors(dialogs: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct known authors per group."""
    d = _known(dialogs.filter(F.col("message_group").isNotNull()).select(
        F.col("message_group").alias("group_id"), F.col("message_from").alias("user_id")), "user_id", users)
    return d.groupBy("group_id").agg(F.count_distinct("user_id").alias("cnt_users_in_group_with_messages"))


def group_conversion_top10(group_log: DataFrame, users: DataFrame, groups: DataFrame, dialogs: DataFrame,
                           n: int = 10) -> DataFrame:
    """The report in its compatibility form: the first ``n`` (group, added
    user's registration time) pairs, and added users over authors x 100."""
    reg = users.filter(F.col("registration_dt").isNotNull()).select(F.col("id").alias("user_id"), "registration_dt")
    a = (group_log.filter(F.col("event") == "add").join(reg, "user_id")
         .join(groups.select(F.col("id").alias("group_id")), "group_id", "left_semi"))
    pairs = a.groupBy("group_id", "registration_dt").agg(F.count_distinct("user_id").alias("cnt_added_users"))
    top = pairs.orderBy("registration_dt", "group_id").limit(n)
    out = top.join(group_authors(dialogs, users), "group_id")
    conv = money(F.col("cnt_added_users").cast("decimal(20,0)") * 100 / F.col("cnt_users_in_group_with_messages"), 2, 10)
    return out.select("group_id", "registration_dt", F.col("cnt_added_users").cast("bigint"),
                      F.col("cnt_users_in_group_with_messages").cast("bigint"), conv.alias("group_conversion"))


def group_conversion_by_group_age(group_log: DataFrame, users: DataFrame, groups: DataFrame, dialogs: DataFrame,
                                  n: int = 10) -> DataFrame:
    """The documented report: for the ``n`` oldest groups, authors over
    added users x 100 (NULL when nobody was added); every group kept."""
    oldest = groups.orderBy("registration_dt", "id").limit(n).select(F.col("id").alias("group_id"), "registration_dt")
    added = (added_users(group_log, users).join(oldest.select("group_id"), "group_id", "left_semi")
             .groupBy("group_id").agg(F.count_distinct("user_id").alias("cnt_added_users")))
    out = oldest.join(added, "group_id", "left").join(group_authors(dialogs, users), "group_id", "left")
    added_n = F.coalesce(F.col("cnt_added_users"), F.lit(0))
    authors = F.coalesce(F.col("cnt_users_in_group_with_messages"), F.lit(0))
    conv = F.when(added_n > 0, money(authors.cast("decimal(20,0)") * 100 / added_n, 2, 10))
    return out.select("group_id", "registration_dt", added_n.cast("bigint").alias("cnt_added_users"),
                      authors.cast("bigint").alias("cnt_users_in_group_with_messages"), conv.alias("group_conversion"))


def _sources(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    r = root.rstrip("/")
    return tuple(spark.read.parquet(f"{r}/{n}.parquet") for n in ("group_log", "chat_users", "chat_groups", "dialogs"))


def group_conversion_top10_job(spark: SparkSession, root: str) -> DataFrame:
    return group_conversion_top10(*_sources(spark, root))


def group_conversion_by_group_age_job(spark: SparkSession, root: str) -> DataFrame:
    return group_conversion_by_group_age(*_sources(spark, root))


def message_sequence(dialogs: DataFrame) -> DataFrame:
    """1..n over all messages in (message_ts, message_id) order."""
    return global_row_number(dialogs.select("message_id", "message_ts"), ["message_ts", "message_id"],
                             name="seq").select("message_id", "seq")


def message_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    return message_sequence(spark.read.parquet(f"{root.rstrip('/')}/dialogs.parquet"))
