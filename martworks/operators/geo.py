"""Spatial operators: nearest reference point and distance joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martworks.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_vector


def _nearest_index_udf(plat, plon, tie_km: float, radius_km: float):
    """Vectorised nearest-point search over a small constant point set.

    Returns the 1-based position of the first point (in key order) whose
    distance is within ``tie_km`` of the smallest, or NULL for a NULL
    coordinate.  Rows are processed in chunks so the distance matrix stays
    within a few million cells whatever the batch size.
    """
    p_lat = np.radians(np.asarray(plat, dtype="float64"))
    p_lon = np.radians(np.asarray(plon, dtype="float64"))
    chunk = max(1, 2_000_000 // max(1, len(p_lat)))

    @F.pandas_udf("double")
    def nearest(lat: pd.Series, lon: pd.Series) -> pd.Series:
        la = np.radians(lat.to_numpy(dtype="float64", na_value=np.nan))
        lo = np.radians(lon.to_numpy(dtype="float64", na_value=np.nan))
        out = np.zeros(len(la), dtype="float64")
        for s in range(0, len(la), chunk):
            a1, o1 = la[s:s + chunk, None], lo[s:s + chunk, None]
            h = (np.sin((p_lat[None, :] - a1) / 2) ** 2
                 + np.cos(a1) * np.cos(p_lat[None, :]) * np.sin((p_lon[None, :] - o1) / 2) ** 2)
            h = np.clip(h, 0.0, 1.0)
            d = 2 * radius_km * np.arctan2(np.sqrt(h), np.sqrt(1.0 - h))
            best = d.min(axis=1)
            out[s:s + chunk] = (d <= (best + tie_km)[:, None]).argmax(axis=1) + 1
        out[np.isnan(la) | np.isnan(lo)] = np.nan
        return pd.Series(out)

    return nearest


def nearest_point(df: DataFrame, points: DataFrame, lat: str = "lat", lon: str = "lon",
                  tie_km: float = 1e-6, out: Sequence[str] = ("city_id", "city")) -> DataFrame:
    """Attach the nearest reference point to every row (rows kept, repeats too).

    ``points`` has (order_key, id, name, lat, lon): distances within
    ``tie_km`` of the smallest are equal and go to the smallest order_key.
    Rows with a NULL coordinate get NULLs.  The points are a reference table:
    their coordinates are shipped with the task, so each row is matched in a
    vectorised Arrow batch without a shuffle, in time proportional to the
    number of points.  Ids and names join back by position.
    """
    rows = points.filter("lat IS NOT NULL AND lon IS NOT NULL").select("order_key", "id", "name", "lat", "lon").collect()
    if not rows:
        return df.withColumn(out[0], F.lit(None).cast("string")).withColumn(out[1], F.lit(None).cast("string"))
    rows.sort(key=lambda r: (r["order_key"] is None, r["order_key"] if r["order_key"] is not None else 0, str(r["id"])))
    udf = _nearest_index_udf([r["lat"] for r in rows], [r["lon"] for r in rows], tie_km, EARTH_RADIUS_KM)
    text = lambda x: None if x is None else str(x)
    named = df.sparkSession.createDataFrame([(i, text(r["id"]), text(r["name"])) for i, r in enumerate(rows, 1)],
                                            f"_i int, `{out[0]}` string, `{out[1]}` string")
    located = F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    raw = udf(F.col(lat), F.col(lon))
    return df.withColumn("_i", F.when(located & ~F.isnan(raw), raw.cast("int"))).join(named, "_i", "left").drop("_i")


def grid_cells(lat: Column, lon: Column, cell: float) -> tuple[Column, Column, Column]:
    """Cell of a point on a 3-D grid over the unit sphere (no pole or date
    line special cases)."""
    x, y, z = unit_vector(lat, lon)
    return tuple(F.floor(c / F.lit(cell)).cast("long") for c in (x, y, z))


def nearby_pairs(points: DataFrame, key: str, id_col: str, radius_km: float = 1.0,
                 lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Pairs of points with the same ``key``, left id < right id, at most
    ``radius_km`` apart.

    Points are bucketed on a 3-D grid whose cell edge is the chord of the
    radius, so partners lie in the same or a neighbouring cell.  The right
    side is expanded to its 27 neighbour cells and equi-joined on (key,
    cell); only candidates from nearby cells are compared, never all pairs
    of a key.  Returns left_*/right_* copies of the point columns.
    """
    chord = 2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    cell = chord * (1 + 1e-9)
    cx, cy, cz = grid_cells(F.col(lat), F.col(lon), cell)
    p = points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull()).withColumn("_cx", cx) \
        .withColumn("_cy", cy).withColumn("_cz", cz)
    cols = [c for c in points.columns]
    left = p.select(*[F.col(c).alias(f"left_{c}") for c in cols], F.col(key).alias("_k"), "_cx", "_cy", "_cz")
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    right = (p.select(*[F.col(c).alias(f"right_{c}") for c in cols], F.col(key).alias("_k"),
                      F.explode(offsets).alias("_ox"), "_cx", "_cy", "_cz")
             .select("*", F.explode(offsets).alias("_oy"))
             .select("*", F.explode(offsets).alias("_oz"))
             .select(*[f"right_{c}" for c in cols], "_k", (F.col("_cx") + F.col("_ox")).alias("_cx"),
                     (F.col("_cy") + F.col("_oy")).alias("_cy"), (F.col("_cz") + F.col("_oz")).alias("_cz")))
    joined = left.join(right, ["_k", "_cx", "_cy", "_cz"]).filter(F.col(f"left_{id_col}") < F.col(f"right_{id_col}"))
    dist = haversine_km(F.col(f"left_{lat}"), F.col(f"left_{lon}"), F.col(f"right_{lat}"), F.col(f"right_{lon}"))
    return joined.filter(dist <= F.lit(radius_km)).drop("_k", "_cx", "_cy", "_cz")
