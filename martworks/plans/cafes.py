"""Restaurant chain: normalise raw daily reports and menus, then the chain's
window reports (top cafes, year over year, manager turnover) and the
phone renumbering.

Raw sales: ``report_date, type, cafe_name, avg_check, manager, manager_phone``.
Raw menus: ``cafe_name, menu`` where the menu maps section -> item -> price.
Keys are name-based UUIDs, so reloading the same names yields the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martworks.functions import money
from martworks.functions.keys import uuid3
from martworks.functions.text import lpad_keep
from martworks.operators.relational import global_row_number, top_n_per_group

MENU_TYPE = "map<string,map<string,decimal(10,2)>>"


def cafe_normalize(raw_sales: DataFrame, raw_menu: DataFrame) -> dict[str, DataFrame]:
    """Managers, restaurants (only those that have a menu) and daily sales,
    keyed by UUIDs of the names."""
    menus = raw_menu.select("cafe_name", F.from_json("menu", MENU_TYPE).alias("menu"))
    restaurants = (raw_sales.select("cafe_name", "type").distinct()
                   .join(menus, "cafe_name")
                   .select(uuid3("cafe_name").alias("restaurant_uuid"), F.col("cafe_name").alias("name"),
                           "type", "menu"))
    managers = (raw_sales.groupBy("manager").agg(F.min("manager_phone").alias("phone"))
                .select(uuid3("manager").alias("manager_uuid"), F.col("manager").alias("name"), "phone"))
    sales = (raw_sales.join(restaurants.select(F.col("name").alias("cafe_name"), "restaurant_uuid"), "cafe_name")
             .select(F.col("report_date").alias("date"), "restaurant_uuid",
                     F.col("avg_check").cast("decimal(6,2)").alias("avg_check")))
    return {"managers": managers, "restaurants": restaurants, "sales": sales}


def manager_tenure(raw_sales: DataFrame) -> DataFrame:
    """First and last report date of each manager at each restaurant."""
    return (raw_sales.groupBy("cafe_name", "manager")
            .agg(F.min("report_date").alias("start_date"), F.max("report_date").alias("end_date"))
            .select(uuid3("cafe_name").alias("restaurant_uuid"), uuid3("manager").alias("manager_uuid"), "start_date", "end_date"))


def top_cafes_by_check(checks: DataFrame, n: int = 3) -> DataFrame:
    """Per cafe type the ``n`` cafes with the highest average check, ranked
    on the average rounded to cents (ties by name, then id).

    ``checks`` has (cafe_id, cafe_name, cafe_type, amount decimal).  The
    average is exact decimal arithmetic, rounded half away from zero.
    """
    per = checks.groupBy("cafe_type", "cafe_id", "cafe_name").agg(
        (F.sum("amount") / F.count("amount")).alias("_avg"))
    per = per.withColumn("avg_check", money(F.col("_avg"), 2, 12))
    ranked = top_n_per_group(per, ["cafe_type"], [F.col("avg_check").desc(), F.col("cafe_name"), F.col("cafe_id")],
                             n, rank_col="rank")
    return ranked.select("cafe_type", F.col("rank").cast("int"), F.col("cafe_id").cast("bigint"), "cafe_name", "avg_check")


def check_year_over_year(checks: DataFrame, skip_year: int | None = 2023) -> DataFrame:
    """Yearly average check per cafe, the previous year that has data, and
    the change in percent from the unrounded averages."""
    y = checks.filter(F.year("date") != skip_year) if skip_year is not None else checks
    y = y.groupBy(F.year("date").alias("year"), "cafe_id", "cafe_name", "cafe_type").agg(
        F.sum("amount").alias("_sum"), F.count("amount").alias("_n"))
    w = Window.partitionBy("cafe_id", "cafe_name", "cafe_type").orderBy(F.col("year").asc_nulls_last())
    y = (y.withColumn("_psum", F.lag("_sum").over(w)).withColumn("_pn", F.lag("_n").over(w))
         .withColumn("_avg", F.col("_sum") / F.col("_n")).withColumn("_prev", F.col("_psum") / F.col("_pn")))
    # Percent from sums and counts, multiplied before the one division, so no rounded quotient is reused.
    num = (F.col("_sum") * F.col("_pn") - F.col("_psum") * F.col("_n")) * 100
    pct = F.when(F.col("_psum") != 0, num / (F.col("_psum") * F.col("_n")))
    return y.select("year", "cafe_id", "cafe_name", "cafe_type", money(F.col("_avg"), 2, 12).alias("avg_check"),
                    money(F.col("_prev"), 2, 12).alias("prev_avg_check"), money(pct, 2, 12).alias("change_pct"))


def manager_turnover(tenure: DataFrame, names: DataFrame, n: int | None = None) -> DataFrame:
    """Distinct managers per cafe over time, most first; ``n`` limits the
    list (by default the whole list is returned)."""
    counts = tenure.groupBy("restaurant_uuid").agg(F.count_distinct("manager_uuid").alias("managers"))
    out = counts.join(names, "restaurant_uuid").orderBy(F.col("managers").desc(), F.col("cafe_name"))
    return out.limit(n) if n else out


def renumber_phones(managers: DataFrame, prefix: str = "8-800-2022-", start: int = 100) -> DataFrame:
    """New numbers from the alphabetical rank: prefix + (rank + start - 1)
    padded to three digits (never cut); the phone becomes [new, old]."""
    ranked = global_row_number(managers, ["name", "manager_uuid"], name="_rank")
    new = F.concat(F.lit(prefix), lpad_keep((F.col("_rank") + start - 1).cast("string"), 3))
    return ranked.select("manager_uuid", "name", F.array(new, F.col("phone")).alias("phones"))
