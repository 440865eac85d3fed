"""Production output from spreadsheets: clean the cells, parse the lines,
keep a product-type dimension and build the flat production mart.

Cells: ``label, quantity`` (columns A and B of a sheet).  A raw line is
``"[part number] name,quantity"``; the part number runs through the first
``]``, the name from the first whitespace to the last comma, less ``]``,
and the quantity follows the last comma.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martworks.operators.loading import insert_if_absent, upsert_dimension


def clean_production_rows(cells: DataFrame) -> DataFrame:
    """Trim, keep labelled rows (label contains '['), strip commas from the
    label; the ``clean`` flag marks rows that survive."""
    label = F.trim("label")
    keep = F.coalesce(label.contains("["), F.lit(False))
    return cells.select("*", F.when(keep, F.regexp_replace(label, ",", "")).alias("clean_label"),
                        F.trim("quantity").alias("clean_quantity"), keep.alias("clean"))


def production_quality(flagged: DataFrame, keys: tuple[str, ...] = ("load_id",)) -> DataFrame:
    """Counts of all, dirty and clean rows per load."""
    return flagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows_all"), F.count_if(~F.col("clean")).alias("rows_dirty"),
                                      F.count_if(F.col("clean")).alias("rows_clean"))


def parse_production_line(raw: DataFrame, col: str = "data") -> DataFrame:
    """Part number, product name and quantity from a raw line."""
    c = F.col(col)
    pn = F.regexp_extract(c, r"^\s*(\[[^\]]*\])", 1)
    last_comma = F.length(c) - F.locate(",", F.reverse(c)) + 1
    has_comma = F.locate(",", c) > 0
    head = F.when(has_comma, F.substring(c, F.lit(1), last_comma - 1)).otherwise(c)
    first_ws = F.locate(" ", head)
    name = F.trim(F.regexp_replace(F.when(first_ws > 0, F.substring(head, first_ws + 1, F.length(c))), r"\]", ""))
    qty = F.when(has_comma, F.trim(F.substring(c, last_comma + 1, F.length(c))).try_cast("int"))
    return raw.select("*", F.when(pn != "", pn).alias("part_number"), name.alias("product_name"), qty.alias("quantity"))


def production_mart(types: DataFrame | None, output: DataFrame | None, parsed: DataFrame,
                    load_ts) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add unseen product types (new ids above the stored ones), append the
    parsed output dated by the load time (a re-run of the same load adds
    nothing) and join both into the flat mart."""
    ts = F.lit(load_ts).cast("timestamp_ntz")
    new_types = parsed.filter(F.col("part_number").isNotNull()).groupBy("part_number").agg(
        F.min("product_name").alias("product_name"))
    types2 = upsert_dimension(types, new_types, ["part_number"], ["part_number"], id_col="product_type_id",
                              update=False)
    rows = parsed.filter(F.col("part_number").isNotNull()).select(
        "part_number", "quantity", ts.alias("output_date"), F.col("line_id"))
    output2 = insert_if_absent(output, rows, ["line_id", "output_date"])
    mart = output2.join(types2, "part_number").select("output_date", "product_type_id", "part_number",
                                                      "product_name", "quantity")
    return types2, output2, mart
