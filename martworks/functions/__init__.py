"""Scalar expressions: text, dates, JSON, geo, keys, money."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def money(c: Column, scale: int = 2, precision: int = 14) -> Column:
    """Round half away from zero to ``scale`` places as decimal(precision, scale).

    Spark rounds decimals HALF_UP, which is away from zero for negatives too.
    """
    return F.round(c, scale).cast(f"decimal({precision},{scale})")
