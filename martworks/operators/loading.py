"""Table maintenance as pure functions ``(target, source) -> new target``.

Storing the result is the job of :class:`martworks.sources.store.TableStore`;
these functions only say what the next version of a table holds, so each
is one Catalyst plan and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martworks.operators.relational import global_row_number, join_null_safe, latest_by_key


def _cols(xs: Sequence[Column | str]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def merge_upsert(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 order: Sequence[Column | str] | None = None,
                 update_cols: Sequence[str] | None = None) -> DataFrame:
    """SCD1 upsert: matched keys take the source values, new keys are added.

    Among several source rows of one key the greatest ``order`` wins (the
    last one when ``order`` is an arrival sequence).  Only ``update_cols``
    change on a match (all non-key columns by default); a source NULL is a
    real update, so the merge is a presence-flagged full outer join rather
    than a ``coalesce``.
    """
    src = latest_by_key(source, keys, order) if order is not None else source
    if target is None:
        return src.select(*source.columns)
    cols = [c for c in target.columns]
    update = set(update_cols) if update_cols is not None else {c for c in cols if c not in keys}
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols]).withColumn("_t_present", F.lit(True))
    s = src.select(*[F.col(c).alias(f"_s_{c}") for c in cols]).withColumn("_s_present", F.lit(True))
    cond = [t[f"_t_{k}"].eqNullSafe(s[f"_s_{k}"]) for k in keys]
    joined = t.join(s, cond, "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.when(F.col("_s_present"), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        elif c in update:
            out.append(F.when(F.col("_s_present"), F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(F.col("_t_present"), F.col(f"_t_{c}")).otherwise(F.col(f"_s_{c}")).alias(c))
    return joined.select(*out)


def insert_if_absent(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                     order: Sequence[Column | str] | None = None) -> DataFrame:
    """Insert-only load: existing rows win; of new source rows per key the
    smallest ``order`` (the first staged) is taken."""
    src = latest_by_key(source, keys, order, earliest=True) if order is not None else source.dropDuplicates(list(keys))
    src = src.select(*source.columns)
    if target is None:
        return src
    new = src.join(target.select(*keys), [src[k].eqNullSafe(target[k]) for k in keys], "left_anti")
    return target.unionByName(new.select(*target.columns))


def merge_additive(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                   sums: Sequence[str], latest: Mapping[str, Column | str] | None = None,
                   order: Column | str | None = None, greatest: Sequence[str] = ()) -> DataFrame:
    """Add source counters to the stored ones; labels take the newest value.

    Columns in ``greatest`` keep the greater of the stored and the new value.

    ``latest`` maps each label column to the ordering that decides the
    newest row (the target rows count as oldest when ``order`` is NULL).
    """
    latest = dict(latest or {})
    ordering = F.col(order) if isinstance(order, str) else order
    src = source.withColumn("_ord", ordering if ordering is not None else F.lit(1))
    if target is not None:
        tgt = target.withColumn("_ord", F.lit(None).cast(src.schema["_ord"].dataType))
        src = tgt.unionByName(src.select(*tgt.columns), allowMissingColumns=True)
    aggs = [F.sum(c).alias(c) for c in sums] + [F.max(c).alias(c) for c in greatest]
    aggs += [F.max_by(F.col(c), F.struct(F.coalesce(F.col("_ord").isNotNull(), F.lit(False)), F.col("_ord"))).alias(c)
             for c in latest]
    return src.groupBy(*keys).agg(*aggs)


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[str],
                assignments: Mapping[str, Column]) -> DataFrame:
    """Joined UPDATE: rows with a match get ``assignments`` (expressions over
    target and ``_src_``-prefixed source columns); no rows are inserted.
    Source keys must be unique."""
    s = source.select(*[F.col(c).alias(f"_src_{c}") for c in source.columns]).withColumn("_matched", F.lit(True))
    cond = [target[k].eqNullSafe(s[f"_src_{k}"]) for k in keys]
    joined = target.join(s, cond, "left")
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(F.col("_matched"), assignments[c]).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def assign_surrogate_keys(dim: DataFrame | None, new: DataFrame, natural_key: Sequence[str],
                          order: Sequence[Column | str], id_col: str = "id") -> DataFrame:
    """Existing ids are kept; unseen natural keys get ids above the current
    maximum, numbered in ``order`` without gaps (a distributed row number,
    not a single-partition window)."""
    candidates = new
    start = 0
    if dim is not None:
        candidates = join_null_safe(new, dim.select(*natural_key), natural_key, "left_anti")
        start = dim.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = global_row_number(candidates, order, name="_seq")
    numbered = numbered.withColumn(id_col, F.col("_seq") + F.lit(int(start))).drop("_seq")
    if dim is None:
        return numbered
    return dim.unionByName(numbered.select(*dim.columns))


def scd2_versions(events: DataFrame, key: Sequence[str], tracked: Sequence[str],
                  ts: str, tiebreak: Sequence[str] = (), open_end: str = "2099-12-31 00:00:00",
                  from_col: str = "active_from", to_col: str = "active_to") -> DataFrame:
    """Versions of a slowly changing dimension from its change events.

    Per key, events are walked in (ts, tiebreak) order, a NULL time last; an event whose
    tracked values differ (NULL-safe) from the previous event's opens a new
    version, the rest change nothing.  A version ends where the next one
    starts; the open one at ``open_end``.  Reapplying the same events gives
    the same versions, so a repeated load adds nothing.
    """
    order = [F.col(ts).asc_nulls_last()] + _cols(tiebreak)
    w = Window.partitionBy(*key).orderBy(*order)
    changed = F.lit(False)
    for c in tracked:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    flagged = events.withColumn("_first", F.row_number().over(w) == 1).withColumn("_changed", changed)
    starts = flagged.filter(F.col("_first") | F.col("_changed")).drop("_first", "_changed")
    w2 = Window.partitionBy(*key).orderBy(*order)
    is_last = F.lead(F.lit(1)).over(w2).isNull()
    return (starts.withColumn(from_col, F.col(ts))
            .withColumn(to_col, F.when(is_last, F.lit(open_end).cast("timestamp_ntz")).otherwise(F.lead(ts).over(w2))))


def scd2_apply(dim: DataFrame | None, changes: DataFrame, key: Sequence[str], tracked: Sequence[str],
               ts: str, tiebreak: Sequence[str] = (), **kw) -> DataFrame:
    """Apply change rows to an SCD2 dimension: the stored versions act as the
    earlier events, so an unchanged re-send opens nothing and a change closes
    the open version at the change time."""
    events = changes.select(*key, *tracked, ts, *tiebreak)
    if dim is not None:
        prior = dim.select(*key, *tracked, F.col(kw.get("from_col", "active_from")).alias(ts),
                           *[F.lit(None).cast(changes.schema[t].dataType).alias(t) for t in tiebreak])
        events = prior.unionByName(events).dropDuplicates([*key, *tracked, ts])
    return scd2_versions(events, key, tracked, ts, tiebreak, **kw)


def incremental_batch(source: DataFrame, cursor_cols: Sequence[str], last: Sequence | None,
                      limit: int | None = None) -> DataFrame:
    """Rows strictly after the cursor in (cursor_cols) order, at most ``limit``.

    The comparison is written on the raw columns so it reaches the Parquet
    scan as a pushed filter; a capped batch is a top-k, which Spark runs as
    a per-partition top-k and one small merge.
    """
    df = source
    if last is not None:
        cond = None
        for i in range(len(cursor_cols)):
            part = F.col(cursor_cols[i]) > F.lit(last[i])
            for j in range(i):
                part = (F.col(cursor_cols[j]) == F.lit(last[j])) & part
            cond = part if cond is None else cond | part
        df = df.filter(cond)
    if limit is not None:
        df = df.orderBy(*cursor_cols).limit(limit)
    return df


def batch_ends(source: DataFrame, cursor: str, limit: int | None) -> list:
    """The last cursor value of each batch of ``limit`` rows, in order; one batch without a limit.

    Only the cursor column is sorted, over all tasks, so that no task gathers
    a batch.  Rows with equal cursor values belong to one batch.
    """
    known = source.select(cursor).filter(F.col(cursor).isNotNull())
    top = known.agg(F.max(cursor)).first()[0]
    if top is None:
        return []
    if limit is None:
        return [top]
    cuts = global_row_number(known, [cursor], "_seq").filter(F.col("_seq") % limit == 0).select(cursor).collect()
    return sorted({top, *[r[0] for r in cuts]})


def merge_latest(target: DataFrame | None, source: DataFrame, keys: Sequence[str],
                 order: Sequence[Column | str]) -> DataFrame:
    """Upsert where the row with the greatest ``order`` wins, stored or new.

    Unlike :func:`merge_upsert` a late-arriving older version never
    replaces a newer stored one, and applying a batch twice changes nothing.
    """
    rows = source if target is None else target.unionByName(source.select(*target.columns))
    return latest_by_key(rows, keys, order).select(*source.columns)


def upsert_dimension(dim: DataFrame | None, source: DataFrame, natural_key: Sequence[str],
                     order: Sequence[Column | str], id_col: str = "id",
                     update: bool = True) -> DataFrame:
    """Surrogate-keyed dimension load.

    Matched members keep their id and (when ``update``) take the source
    attributes; unmatched stored members stay; new members get ids above the
    current maximum in ``order``.  ``source`` has one row per natural key.
    """
    if dim is None:
        return assign_surrogate_keys(None, source, natural_key, order, id_col).select(
            id_col, *[c for c in source.columns])
    cols = dim.columns
    ids = dim.select(*natural_key, id_col)
    if update:
        matched = join_null_safe(source, ids, natural_key).select(*cols)
        kept = join_null_safe(dim, source.select(*natural_key), natural_key, "left_anti").select(*cols)
        base = kept.unionByName(matched)
    else:
        base = dim
    new = join_null_safe(source, ids, natural_key, "left_anti").select(*source.columns)
    numbered = global_row_number(new, order, name="_seq")
    start = dim.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = numbered.withColumn(id_col, F.col("_seq") + F.lit(int(start))).drop("_seq")
    return base.unionByName(numbered.select(*cols))
