"""Weather observations from per-city API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martworks.operators.loading import insert_if_absent

RESPONSE_SCHEMA = ("location struct<name:string,region:string,country:string,localtime:string>, "
                   "current struct<temp_c:double,temp_f:double,wind_mph:double,wind_kph:double,"
                   "wind_degree:int,wind_dir:string>")
# Flattened response fields kept, and the four that are renamed.
KEEP = ["location_name", "location_region", "location_country", "location_localtime", "current_temp_c",
        "current_temp_f", "current_wind_mph", "current_wind_kph", "current_wind_degree", "current_wind_dir"]
RENAMES = {"location_name": "city", "location_region": "region", "location_country": "country",
           "location_localtime": "local_time"}


def flatten_struct(df: DataFrame, sep: str = "_") -> DataFrame:
    """Join nested field names recursively (arrays stay whole) in one select."""
    def walk(schema: StructType, prefix: list[str]):
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                yield from walk(f.dataType, path)
            else:
                yield F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path))
    return df.select(*walk(df.schema, []))


def project_rename(df: DataFrame, keep: list[str], renames: dict[str, str], constants: dict | None = None) -> DataFrame:
    """Keep listed columns (absent ones are skipped), rename and add constants."""
    cols = [F.col(c).alias(renames.get(c, c)) for c in keep if c in df.columns]
    cols += [F.lit(v).alias(k) for k, v in (constants or {}).items()]
    return df.select(*cols)


def weather_observations(table: DataFrame | None, responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Parse, flatten, keep ten fields, rename four and insert rows whose
    (city, local time) is not stored yet.  Of several new readings for one
    key the smallest by all other fields is taken, so a repeated run agrees."""
    parsed = responses.select(F.from_json(body_col, RESPONSE_SCHEMA).alias("r")).select("r.*")
    rows = project_rename(flatten_struct(parsed), KEEP, RENAMES)
    rows = rows.withColumn("local_time", F.try_to_timestamp(F.col("local_time"), F.lit("yyyy-MM-dd HH:mm"))
                           .cast("timestamp_ntz")).filter(F.col("city").isNotNull() & F.col("local_time").isNotNull())
    keys = ["city", "local_time"]
    return insert_if_absent(table, rows, keys, [c for c in rows.columns if c not in keys])
