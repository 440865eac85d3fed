"""Data Vault loading: hubs, links and satellites as insert-only merges.

Every hub, link and satellite row carries ``load_dt`` and ``load_src``.
Keys are 64-bit xxHash values of hub name and business key, the same in every
run.  An integer business key is one 8-byte block, which xxHash mixes
reversibly, so two keys of a hub never share a hash.
Loading the same stage again inserts nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.operators.relational import join_null_safe, latest_by_key


def _stamp(df: DataFrame, load_dt, load_src: str) -> DataFrame:
    return df.withColumn("load_dt", F.lit(load_dt).cast("timestamp_ntz")).withColumn("load_src", F.lit(load_src))


def hub_key(hub: str, key: Column | str) -> Column:
    return F.xxhash64(F.lit(hub), key)


def load_hub(hub_table: DataFrame | None, stage: DataFrame, hub: str, key: str,
             extras: Sequence[str] = (), load_dt=None, load_src: str = "s3",
             order: Sequence[str] | None = None) -> DataFrame:
    """Insert unseen business keys of ``stage`` into a hub.

    Of several stage rows per key the first by ``order`` (default: the
    extras) is kept.  Columns: hk, business key, extras, load_dt, load_src.
    """
    src = stage.filter(F.col(key).isNotNull()).select(key, *extras)
    src = latest_by_key(src, [key], list(order or extras) or [key], earliest=True)
    rows = _stamp(src.select(hub_key(hub, key).alias("hk"), key, *extras), load_dt, load_src)
    if hub_table is None:
        return rows
    return hub_table.unionByName(rows.join(hub_table.select(key), key, "left_anti"))


def load_link(link_table: DataFrame | None, pairs: DataFrame, left: tuple[str, str], right: tuple[str, str],
              load_dt=None, load_src: str = "s3") -> DataFrame:
    """Insert unseen (left, right) business-key pairs into a link.

    ``left`` and ``right`` are (hub name, column).  The link key hashes the
    two hub keys in this order.
    """
    (lh, lc), (rh, rc) = left, right
    src = pairs.select(lc, rc).distinct()
    rows = src.select(F.xxhash64(hub_key(lh, lc), hub_key(rh, rc)).alias("hk_link"),
                      hub_key(lh, lc).alias(f"hk_{lc}"), hub_key(rh, rc).alias(f"hk_{rc}"), lc, rc)
    rows = _stamp(rows, load_dt, load_src)
    if link_table is None:
        return rows
    return link_table.unionByName(join_null_safe(rows, link_table.select(lc, rc), [lc, rc], "left_anti"))


def load_satellite(sat_table: DataFrame | None, stage: DataFrame, parent_key: str, attrs: Sequence[str],
                   mode: str = "first", load_dt=None, load_src: str = "s3",
                   order: Sequence[str] | None = None) -> DataFrame:
    """Attach descriptive attributes to a parent key.

    ``first`` inserts only for parents without a row (the first loaded value
    stays); ``latest`` overwrites the stored row.  Neither keeps history.
    """
    src = stage.select(parent_key, *attrs)
    src = latest_by_key(src, [parent_key], list(order or [parent_key]), earliest=True) if order else \
        src.dropDuplicates([parent_key])
    rows = _stamp(src, load_dt, load_src)
    if sat_table is None:
        return rows
    if mode == "first":
        return sat_table.unionByName(rows.join(sat_table.select(parent_key), parent_key, "left_anti"))
    return sat_table.join(rows.select(parent_key), parent_key, "left_anti").unionByName(rows)


def load_event_satellite(sat_table: DataFrame | None, events: DataFrame, keys: Sequence[str],
                         attrs: Sequence[str] = (), load_dt=None, load_src: str = "s3") -> DataFrame:
    """Many events per link key: insert every unseen (keys) event, so a
    link that already has history still receives later events."""
    src = events.select(*keys, *attrs)
    rows = _stamp(src, load_dt, load_src)
    if sat_table is None:
        return rows
    return sat_table.unionByName(rows.join(sat_table.select(*keys), list(keys), "left_anti"))
