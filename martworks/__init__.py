"""martworks: warehouse loading, marts, geo analytics and streams on Spark.

Every operator is a function from DataFrames to a DataFrame, so batch and
streaming inputs share the same logic and Catalyst sees one plan per target
table.  Jobs that persist results go through :mod:`martworks.sources.store`.
"""

from martworks.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
