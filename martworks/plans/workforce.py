"""Workforce reports over an employee table.

Staff: ``id, name, redh (hours owed), greenh (hours banked), workingshift,
state (role), department``.  Reports are long-format tables (one row per
employee where names are listed), so a department of any size never has
to be gathered into one list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.operators.relational import join_null_safe

# Planned headcount per role; 63 in total.
STAFF_PLAN = [("admin", 1), ("master", 2), ("category_1", 19), ("category_2", 15), ("category_3", 10),
              ("category_4", 16)]
OWED_HOURS_LIMIT = 16


def rotate_shifts(staff: DataFrame, month: int) -> DataFrame:
    """Next month's shift: 1 and 2 swap; any other value, NULL too, becomes
    1 in even months and 2 in odd ones."""
    other = 1 if month % 2 == 0 else 2
    s = F.col("workingshift")
    return staff.withColumn("workingshift", F.when(s == 1, 2).when(s == 2, 1).otherwise(other).cast("int"))


def shift_roster(staff: DataFrame, month: int, keys: tuple[str, ...] = ("department",)) -> DataFrame:
    """Names and headcount of shifts 1 and 2, now and next month.

    One row per (roster, key, shift, employee) with the shift's headcount;
    a reader sorts names within a shift.
    """
    def roster(df: DataFrame, label: str) -> DataFrame:
        d = df.filter(F.col("workingshift").isin(1, 2))
        counts = d.groupBy(*keys, "workingshift").agg(F.count(F.lit(1)).alias("headcount"))
        return (d.join(counts, [*keys, "workingshift"])
                .select(F.lit(label).alias("roster"), *keys, F.col("workingshift").alias("shift"), "headcount",
                        "id", "name"))
    return roster(staff, "current").unionByName(roster(rotate_shifts(staff, month + 1), "next"))


def staffing_gaps(staff: DataFrame, plan: list[tuple[str, int]] = STAFF_PLAN,
                  keys: tuple[str, ...] = ("department",)) -> DataFrame:
    """Planned, filled and vacant positions per role and key value, with the
    employees who fill them and their hour balances.

    One row per employee, or one with a NULL ``id`` for a planned role that
    nobody fills; a row with a NULL role and ``id`` has the totals of a key
    value.  The plan applies to every key value, NULL too; a role outside the
    plan has 0 planned positions.
    """
    roles = F.explode(F.array(*[F.struct(F.lit(r).alias("state"), F.lit(n).alias("planned")) for r, n in plan]))
    planned = staff.select(*keys).distinct().select(*keys, roles.alias("p")).select(*keys, "p.*", F.lit(0).alias("filled"))
    filled = staff.select(*keys, F.coalesce("state", F.lit("none")).alias("state"), F.lit(0).alias("planned"),
                          F.lit(1).alias("filled"))
    counts = [F.sum("planned").alias("planned"), F.sum("filled").alias("filled"),
              (F.sum("planned") - F.sum("filled")).alias("vacant")]
    positions = planned.unionByName(filled)
    people = staff.select(*keys, F.coalesce("state", F.lit("none")).alias("state"), "id", "name", *_hours())
    per_role = join_null_safe(positions.groupBy(*keys, "state").agg(*counts), people, [*keys, "state"], "left")
    totals = positions.groupBy(*keys).agg(*counts)
    return per_role.unionByName(totals, allowMissingColumns=True)


def _hours() -> list[Column]:
    owed = F.coalesce(F.col("redh"), F.lit(0))
    return [owed.alias("hours_owed"), F.coalesce(F.col("greenh"), F.lit(0)).alias("hours_banked"),
            (owed > OWED_HOURS_LIMIT).alias("over_limit")]


def hour_balances(staff: DataFrame) -> DataFrame:
    """Hours owed and banked per employee (NULL as 0), flagged when the owed
    hours pass the limit stated in the reminders."""
    return staff.select("id", "name", "department", *_hours())
