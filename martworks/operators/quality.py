"""Constraint checks as data: valid rows plus one row per violation.

Parquet enforces no keys or checks, so table constraints become rules
evaluated in one pass: NOT NULL, CHECK (a NULL passes, as in SQL), value
domains and lengths, UNIQUE and PRIMARY KEY (an aggregate of duplicate keys
joined back) and FOREIGN KEY (an anti join against the parent keys).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def not_null(col: str) -> tuple[str, Column]:
    return f"not_null_{col}", F.col(col).isNull()


def check(name: str, cond: Column) -> tuple[str, Column]:
    """A CHECK rule: violated when ``cond`` is false; NULL passes."""
    return name, F.coalesce(~cond, F.lit(False))


def in_domain(col: str, values: Sequence) -> tuple[str, Column]:
    return check(f"domain_{col}", F.col(col).isin(*values))


def max_length(col: str, n: int) -> tuple[str, Column]:
    return check(f"length_{col}", F.length(col) <= n)


def check_constraints(df: DataFrame, id_col: str, rules: Sequence[tuple[str, Column]] = (),
                      unique: Sequence[Sequence[str]] = (),
                      foreign: Sequence[tuple] = (),
                      carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Return (valid rows, violations ``id_col, rule, *carry``).

    ``rules`` are (name, violated) pairs; ``unique`` lists key column sets
    that may not repeat (every row of a repeated key violates it, NULL keys
    are exempt); ``foreign`` lists (column, parent table, parent column[,
    rule name]), where a NULL reference passes.
    """
    cols = [id_col, *carry]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]) if rules else F.array().cast("array<string>")
    row_v = df.select(*cols, F.explode(F.array_compact(flags)).alias("rule"))
    parts = [row_v.select(id_col, "rule", *carry)]
    for keys in unique:
        k = list(keys)
        present = df
        for c in k:
            present = present.filter(F.col(c).isNotNull())
        dups = present.groupBy(*k).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(*k)
        name = "unique_" + "_".join(k)
        parts.append(present.join(dups, k, "left_semi").select(id_col, F.lit(name).alias("rule"), *carry))
    for fk in foreign:
        col, parent, parent_col = fk[:3]
        name = fk[3] if len(fk) > 3 else f"fk_{col}"
        keys = parent.select(F.col(parent_col).alias(col)).distinct()
        bad = df.filter(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(bad.select(id_col, F.lit(name).alias("rule"), *carry))
    violations = parts[0]
    for p in parts[1:]:
        violations = violations.unionByName(p)
    valid = df.join(violations.select(id_col).distinct(), id_col, "left_anti")
    return valid, violations
