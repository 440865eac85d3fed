"""Text expressions with PostgreSQL-like semantics where Spark differs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: tuple[str, ...] = ("", "null")) -> Column:
    """NULL when the trimmed text is one of ``tokens`` (any case), else the
    trimmed text."""
    t = F.trim(_c(c))
    return F.when(F.lower(t).isin(*[x.lower() for x in tokens]), F.lit(None).cast("string")).otherwise(t)


def clean_nulls(c: Column | str, token: str = "null", default=None) -> Column:
    """The literal text ``token`` becomes NULL, then NULL becomes ``default``."""
    x = F.nullif(_c(c), F.lit(token))
    return x if default is None else F.coalesce(x, F.lit(default))


def regex_group(c: Column | str, pattern: str, group: int = 1) -> Column:
    """Capture group, or NULL when the pattern does not match (Spark's
    ``regexp_extract`` would return '')."""
    x = _c(c)
    return F.when(x.rlike(pattern), F.regexp_extract(x, pattern, group))


def full_match(c: Column | str, pattern: str) -> Column:
    """Whole-text match, anchored with ``\\A`` and ``\\z`` (``$`` would also
    match before a final newline)."""
    return _c(c).rlike(r"\A(?:" + pattern + r")\z")


def spaced(c: Column | str) -> Column:
    """Characters separated by single spaces: 'AB1' -> 'A B 1'."""
    return F.array_join(F.split(_c(c), ""), " ")


def lpad_keep(c: Column | str, width: int, pad: str = "0") -> Column:
    """Left pad to ``width`` without cutting longer text (``lpad`` cuts)."""
    x = _c(c).cast("string")
    return F.when(F.length(x) >= width, x).otherwise(F.lpad(x, width, pad))


def concat_skip_nulls(*cols: Column | str) -> Column:
    """CONCAT that skips NULL arguments."""
    return F.concat_ws("", *[_c(c) for c in cols])
