"""Key functions: hashed integer keys and name-based UUIDs, as expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 namespace for X.500 distinguished names.
NAMESPACE_X500 = "6ba7b814-9dad-11d1-80b4-00c04fd430c8"

_NULL_TOKEN = "\u0000"
_SEPARATOR = "\u001f"


def _key_text(*cols: Column | str) -> Column:
    """Delimit the parts and encode NULL explicitly, so (a, bc) != (ab, c)."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(_NULL_TOKEN)) for c in cols]
    return F.concat_ws(_SEPARATOR, *parts)


def hash_key(*cols: Column | str) -> Column:
    """64-bit integer key from one or more columns.

    The first 15 hex digits (60 bits) of the MD5 of the delimited parts, so
    the value is the same in Spark and in any engine with ``md5``; it depends
    on the parts alone and not on the run.  Collisions become plausible from
    about 10^8 keys; use :func:`uuid3_key` for larger key sets.
    """
    return F.conv(F.substring(F.md5(_key_text(*cols)), 1, 15), 16, 10).cast("long")


def uuid3(name: Column | str, namespace: str = NAMESPACE_X500) -> Column:
    """Name-based UUID version 3 of a text column, lower-case canonical form.

    MD5 over the namespace bytes followed by the UTF-8 name; the version
    nibble becomes 3 and the variant bits 10.  NULL names give NULL.
    """
    name_col = F.col(name) if isinstance(name, str) else name
    digest = F.md5(F.concat(F.unhex(F.lit(namespace.replace("-", ""))),
                            F.encode(name_col, "UTF-8")))
    variant = F.lower(F.hex(F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
                            .bitwiseAND(3).bitwiseOR(8)))
    return F.when(name_col.isNotNull(), F.concat_ws("-",
                       F.substring(digest, 1, 8),
                       F.substring(digest, 9, 4),
                       F.concat(F.lit("3"), F.substring(digest, 14, 3)),
                       F.concat(variant, F.substring(digest, 18, 3)),
                       F.substring(digest, 21, 12)))


def uuid3_key(*cols: Column | str, namespace: str = NAMESPACE_X500) -> Column:
    """UUID v3 of several parts joined with ``/`` (link keys are ``a/b``)."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    name = parts[0].cast("string") if len(parts) == 1 else F.concat_ws("/", *[p.cast("string") for p in parts])
    return uuid3(name, namespace)


def random_uuid() -> Column:
    """A random row identifier; materialize before it is read twice."""
    return F.expr("uuid()")
