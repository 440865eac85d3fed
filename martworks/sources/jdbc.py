"""Database and document-store connectors.

JDBC reads are partitioned on a numeric column so a large table is read
by many tasks in parallel, and a day filter is pushed to the database as a
range on the raw column.  Document collections arrive as JSON lines (or any
connector's DataFrame) and become the staging envelope
``(object_id, object_value, update_ts)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, day: str | None = None, day_col: str | None = None,
              partition_col: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int = 8, properties: dict[str, str] | None = None) -> DataFrame:
    """A whole table, or one day of it, read in ``partitions`` ranges."""
    source = table
    if day is not None and day_col is not None:
        source = (f"(SELECT * FROM {table} WHERE {day_col} >= DATE '{day}' "
                  f"AND {day_col} < DATE '{day}' + INTERVAL '1' DAY) t")
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_col is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", partition_col).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
               batch_size: int = 10_000) -> None:
    """Append rows by column name."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def read_documents(docs: DataFrame, id_field: str = "_id", ts_field: str = "update_ts",
                   value_col: str = "value") -> DataFrame:
    """A collection of JSON documents as the staging envelope."""
    v = F.col(value_col)
    return docs.select(F.get_json_object(v, f"$.{id_field}").alias("object_id"), v.alias("object_value"),
                       F.try_to_timestamp(F.get_json_object(v, f"$.{ts_field}")).cast("timestamp_ntz").alias("update_ts"))
