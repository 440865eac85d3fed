"""JSON document helpers and the document shapes the loaders read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ORDER_SCHEMA = (
    "_id string, date string, final_status string, cost decimal(14,2), payment decimal(14,2), "
    "restaurant struct<id:string>, user struct<id:string>, "
    "order_items array<struct<id:string,name:string,price:decimal(19,5),quantity:int>>, "
    "statuses array<struct<status:string,dttm:string>>, update_ts string"
)
USER_SCHEMA = "_id string, name string, login string, update_ts string"
COURIER_SCHEMA = "_id string, name string"
MENU_ITEM = "struct<_id:string,name:string,price:decimal(14,2),category:string>"
RESTAURANT_SCHEMA = f"_id string, name string, update_ts string, menu array<{MENU_ITEM}>"
DELIVERY_SCHEMA = (
    "order_id string, order_ts string, delivery_id string, courier_id string, address string, "
    "delivery_ts string, rate double, sum decimal(14,2), tip_sum decimal(14,2)"
)
BONUS_TRANSACTION_SCHEMA = (
    "user_id long, order_id string, order_date string, "
    "product_payments array<struct<product_id:string,product_name:string,price:decimal(19,5),"
    "quantity:int,product_cost:decimal(19,5),bonus_payment:decimal(19,5),bonus_grant:decimal(19,5)>>"
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(c: Column | str) -> Column:
    """True when the text parses as a JSON object (truncated text, arrays,
    scalars and NULL do not)."""
    return F.coalesce(F.json_object_keys(_c(c)).isNotNull(), F.lit(False))


def parse(c: Column | str, schema: str) -> Column:
    """Typed view of a JSON column; missing or malformed fields are NULL.

    One ``from_json`` per column instead of one lookup per field, so the
    text is tokenised once.
    """
    return F.from_json(_c(c), schema, {"mode": "PERMISSIVE"})


def to_json_keep_nulls(c: Column) -> Column:
    """Serialise a struct keeping NULL fields as ``null``."""
    return F.to_json(c, {"ignoreNullFields": "false"})


def edit_json_items(c: Column | str, field: str, edit: Callable[[Column], Column]) -> Column:
    """Change the objects of an array field of a JSON document, leaving all else as it is.

    ``edit`` takes an object as a map from field name to value (``variant``)
    and returns the changed map.  No schema is needed, so fields that nobody
    declared stay, and so do nulls.  The order of fields may change.  A
    document without the array comes back as it was.
    """
    document = F.try_parse_json(_c(c)).cast("map<string,variant>")
    items = F.try_variant_get(F.try_parse_json(_c(c)), f"$.{field}", "array<map<string,variant>>")
    changed = F.to_variant_object(F.transform(items, edit))
    return F.when(items.isNull(), _c(c)).otherwise(F.to_json(
        F.transform_values(document, lambda k, v: F.when(k == field, changed).otherwise(v)), {"ignoreNullFields": "false"}))
