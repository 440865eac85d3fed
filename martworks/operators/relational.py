"""Relational building blocks that are more than one Spark built-in.

Where an operation is a single built-in (``join``, ``filter``, ``pivot``),
jobs call it directly; these helpers add the tie-breaks, NULL rules and
scale safeguards that the built-ins leave open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(xs: Sequence[Column | str]) -> list[Column]:
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  earliest: bool = False, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the row with the greatest (or smallest) ``order`` per key.

    Returns all columns, or the keys and ``columns``; the others are then not
    shuffled, unless ``order`` needs them.

    ``max_by`` over a struct of the whole row is an aggregate with a partial
    (map-side) phase, so repeated copies collapse before the shuffle and a
    hot key never gathers its rows in one task.  Give ``order`` a total
    tie-break (an id) to make the choice deterministic.
    """
    others = [c for c in (df.columns if columns is None else columns) if c not in keys]
    row = F.struct(*[F.col(c) for c in others])
    rank = F.struct(*_cols(order))
    pick = F.min_by(row, rank) if earliest else F.max_by(row, rank)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, "_row.*")


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """First ``n`` rows per group by ``order`` (row_number, so exactly n).

    Spark plans a ``WindowGroupLimit`` below the shuffle, so each task keeps
    only n rows per group before the exchange.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = rank_col or "_rn"
    out = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= n)
    return out if rank_col else out.drop(rn)


def union_distinct(*dfs: DataFrame, deal_by: Sequence[str] = ()) -> DataFrame:
    """N-way UNION: align by name, then one distinct over the whole row.

    Where few rows are equal, name in ``deal_by`` columns with many values:
    rows are then dealt out by these first, instead of each task gathering
    nearly all its rows in a hash table before the shuffle.
    """
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return (out.repartition(*deal_by) if deal_by else out).distinct()


def join_not_in(left: DataFrame, right: DataFrame, key: str, right_key: str | None = None) -> DataFrame:
    """SQL ``NOT IN (subquery)``: a NULL on the right removes every row, and a
    NULL on the left is kept only if the right side is empty."""
    rk = right_key or key
    r = right.select(F.col(rk).alias("_nk"))
    some = r.limit(1).select(F.lit(True).alias("_some"))
    has_null = r.filter(F.col("_nk").isNull()).limit(1).select(F.lit(True).alias("_has_null"))
    kept = left.join(r, F.col(key) == F.col("_nk"), "left_anti")
    kept = kept.join(F.broadcast(some), kept[key].isNull(), "left_anti")
    return kept.join(F.broadcast(has_null), how="left_anti")


def join_null_safe(left: DataFrame, right: DataFrame, keys: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on columns of the same name where NULL matches NULL.

    The keys come once, from the left side.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    r = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = [left[k].eqNullSafe(r[f"_right_{k}"]) for k in keys]
    return left.join(r, on, how).drop(*[f"_right_{k}" for k in keys])


def max_with_ties(df: DataFrame, col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Every row at the maximum of ``col`` (per group when keys are given).

    The maximum is an aggregate joined back (per group) or an uncorrelated
    scalar subquery (global), so no window gathers a whole group.
    """
    if keys:
        m = df.groupBy(*keys).agg(F.max(col).alias("_max"))
        return df.join(m, list(keys)).filter(F.col(col) == F.col("_max")).drop("_max")
    return df.filter(F.col(col) == df.select(F.max(col)).scalar())


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "seq",
                      partitions: int | None = None) -> DataFrame:
    """1..n over the whole table in ``order``, without a single-task window.

    Rows are range-partitioned on the order and sorted inside each
    partition; each row's position is its partition's offset (a running sum
    over the per-partition counts, one row per partition) plus its position
    inside the partition.  The ranged rows are checkpointed (to the shared
    checkpoint folder) so both passes see one split: two separate range
    exchanges sample their bounds with different seeds and may split the
    rows differently.  ``order`` must be a total order.
    """
    spark = df.sparkSession
    order_cols = _cols(order)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    ranged = (ranged.withColumn("_pid", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + 1)
            .drop("_mid", "_pid", "_local", "_off"))


def sort_pg(*specs: tuple[str, bool]) -> list[Column]:
    """PostgreSQL NULL order: NULLs last ascending, first descending."""
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_first() for c, asc in specs]


def page_rows(df: DataFrame, order: Sequence[Column | str], limit: int, offset: int = 0) -> DataFrame:
    """One page of a totally ordered result."""
    return df.orderBy(*_cols(order)).offset(offset).limit(limit)
