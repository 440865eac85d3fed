"""DuckDB SQL stating what the order-stream queries return once every
document has arrived (views order_docs and entity_docs)."""

from martworks.plans.delivery_sql import _IS_OBJ

_OBJ = _IS_OBJ.format(c="object_value")

STAGED_SQL = f"""
SELECT object_id, id, object_type, update_ts, object_value FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY id DESC) AS rn FROM order_docs WHERE {_OBJ})
WHERE rn = 1
"""

STREAM_QUARANTINE_SQL = f"""
WITH t AS (SELECT id, object_id, object_type, object_value, {_OBJ} AS ok FROM order_docs),
r AS (SELECT id, object_id, object_value,
             CASE WHEN NOT ok THEN 'malformed'
                  WHEN object_type IS DISTINCT FROM 'order' THEN 'not_order'
                  WHEN (CASE WHEN ok THEN object_value END)->>'$._id' IS NULL
                    OR (CASE WHEN ok THEN object_value END)->>'$._id' <> object_id THEN 'id_mismatch' END AS reason
      FROM t)
SELECT id, object_id, reason, object_value AS raw FROM r WHERE reason IS NOT NULL
"""

_LATEST = """
SELECT object_id, object_value AS v FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC NULLS LAST, id DESC) AS rn
  FROM entity_docs WHERE collection = '{c}' AND {obj}) WHERE rn = 1"""

_ENRICHED = f"""
u AS ({_LATEST.format(c='users', obj=_OBJ)}),
r AS ({_LATEST.format(c='restaurants', obj=_OBJ)}),
m0 AS (SELECT object_id AS restaurant_id, unnest(CAST(v->'$.menu' AS JSON[])) AS m,
              generate_subscripts(CAST(v->'$.menu' AS JSON[]), 1) AS pos FROM r),
mi AS (SELECT restaurant_id, item_id, category FROM (
         SELECT restaurant_id, m->>'$._id' AS item_id, m->>'$.category' AS category,
                row_number() OVER (PARTITION BY restaurant_id, m->>'$._id' ORDER BY pos) AS rn
         FROM m0 WHERE m->>'$._id' IS NOT NULL) WHERE rn = 1),
o AS (SELECT id, object_value AS v FROM order_docs WHERE object_type = 'order' AND {_OBJ}),
it AS (SELECT id, v->>'$.restaurant.id' AS restaurant_id, unnest(CAST(v->'$.order_items' AS JSON[])) AS it,
              generate_subscripts(CAST(v->'$.order_items' AS JSON[]), 1) AS pos FROM o),
p AS (SELECT it.id, list(struct_pack(id := it->>'$.id', name := it->>'$.name',
                                     price := CAST(it->>'$.price' AS DECIMAL(14,2)),
                                     quantity := CAST(it->>'$.quantity' AS INTEGER), category := mi.category)
                         ORDER BY pos) AS products
      FROM it LEFT JOIN mi ON mi.restaurant_id = it.restaurant_id AND mi.item_id = it->>'$.id' GROUP BY it.id),
en AS (
  SELECT o.id, v->>'$._id' AS order_id, try_strptime(v->>'$.date', '%Y-%m-%d %H:%M:%S') AS order_date,
         v->>'$.final_status' AS status, coalesce(CAST(v->>'$.cost' AS DECIMAL(14,2)), 0) AS cost,
         coalesce(CAST(v->>'$.payment' AS DECIMAL(14,2)), 0) AS payment, v->>'$.restaurant.id' AS restaurant_id,
         coalesce((SELECT r.v->>'$.name' FROM r WHERE r.object_id = o.v->>'$.restaurant.id'), '') AS restaurant_name,
         v->>'$.user.id' AS user_id,
         coalesce((SELECT u.v->>'$.name' FROM u WHERE u.object_id = o.v->>'$.user.id'), '') AS user_name,
         CASE WHEN json_type(v->'$.order_items') = 'ARRAY' THEN coalesce(p.products, []) END AS products
  FROM o LEFT JOIN p USING (id))"""

ORDER_STREAM_ENRICH_SQL = f"WITH {_ENRICHED} SELECT * FROM en"

_UUID3 = """CASE WHEN {c} IS NOT NULL THEN (
  WITH q AS (SELECT md5(unhex('6ba7b8149dad11d180b400c04fd430c8') || encode({c})) AS h)
  SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-3' || substr(h, 14, 3) || '-' ||
         lower(printf('%x', (CAST(('0x' || substr(h, 17, 1)) AS INTEGER) & 3) | 8)) || substr(h, 18, 3) || '-' ||
         substr(h, 21, 12) FROM q) END"""

_EVENTS = f"""
ev0 AS (SELECT id, order_id, user_id, unnest(products) AS p, generate_subscripts(products, 1) AS item_pos
        FROM en WHERE status = 'CLOSED'),
ev AS (SELECT id, CAST(item_pos AS INTEGER) AS item_pos, order_id, user_id, p.id AS product_id,
              p.name AS product_name, {_UUID3.format(c='p.category')} AS category_id, p.category AS category_name
       FROM ev0)"""

CLOSED_ORDER_EVENTS_SQL = f"WITH {_ENRICHED}, {_EVENTS} SELECT * FROM ev"

USER_PRODUCT_COUNTERS_SQL = f"""
WITH {_ENRICHED}, {_EVENTS}
SELECT user_id, product_id, arg_max(product_name, id) AS product_name, count(DISTINCT order_id) AS order_cnt
FROM ev WHERE user_id IS NOT NULL AND user_id <> '' AND product_id IS NOT NULL AND product_id <> ''
GROUP BY ALL
"""

USER_CATEGORY_COUNTERS_SQL = f"""
WITH {_ENRICHED}, {_EVENTS}
SELECT user_id, category_id, any_value(category_name) AS category_name, count(DISTINCT order_id) AS order_cnt
FROM ev WHERE user_id IS NOT NULL AND user_id <> '' AND category_name IS NOT NULL
GROUP BY user_id, category_id
"""
