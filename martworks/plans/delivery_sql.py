"""DuckDB SQL stating what the food-delivery queries return.

Each constant runs over views named after the raw tables (order_docs,
entity_docs, bonus_events, delivery_docs) and is compared with the Spark
job of the same name in the tests.
"""

_IS_OBJ = "coalesce(try(json_type({c})) = 'OBJECT', false)"
_TS = "'%Y-%m-%d %H:%M:%S'"

_CUR_ORDERS = f"""
cur AS (
  SELECT object_id, id, update_ts, object_value AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC NULLS LAST, id DESC) AS rn
    FROM order_docs WHERE object_type = 'order' AND {_IS_OBJ.format(c='object_value')}) WHERE rn = 1)"""

_LATEST_REST = f"""
lr AS (
  SELECT object_id, id, update_ts, object_value AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC NULLS LAST, id DESC) AS rn
    FROM entity_docs WHERE collection = 'restaurants' AND {_IS_OBJ.format(c='object_value')}) WHERE rn = 1)"""

_RESOLVED = """
o AS (
  SELECT * FROM cur
  WHERE v->>'$.user.id' IN (SELECT object_id FROM entity_docs WHERE collection = 'users')
    AND v->>'$.restaurant.id' IN (SELECT object_id FROM entity_docs WHERE collection = 'restaurants'))"""

_MENU_ITEMS = """
mi AS (
  SELECT object_id AS restaurant_id, v->>'$.name' AS restaurant_name,
         unnest(CAST(v->'$.menu' AS JSON[])) AS m, generate_subscripts(CAST(v->'$.menu' AS JSON[]), 1) AS pos
  FROM lr)"""

_SALES = f"""
items AS (SELECT v->>'$._id' AS order_key, unnest(CAST(v->'$.order_items' AS JSON[])) AS it FROM o),
s AS (
  SELECT order_key, it->>'$.id' AS product_id, sum(CAST(it->>'$.quantity' AS INTEGER)) AS cnt,
         max(CAST(it->>'$.price' AS DECIMAL(19,5))) AS price,
         sum(CAST(it->>'$.quantity' AS INTEGER) * CAST(it->>'$.price' AS DECIMAL(19,5))) AS total
  FROM items WHERE it->>'$.id' IN (SELECT m->>'$._id' FROM mi) GROUP BY ALL),
b AS (
  SELECT event_value->>'$.order_id' AS order_key,
         unnest(CAST(event_value->'$.product_payments' AS JSON[])) AS pp
  FROM bonus_events WHERE event_type = 'bonus_transaction' AND {_IS_OBJ.format(c='event_value')}),
bs AS (
  SELECT order_key, pp->>'$.product_id' AS product_id,
         sum(CAST(pp->>'$.bonus_payment' AS DECIMAL(19,5))) AS bp,
         sum(CAST(pp->>'$.bonus_grant' AS DECIMAL(19,5))) AS bg
  FROM b GROUP BY ALL),
fps AS (SELECT * FROM s JOIN bs USING (order_key, product_id))"""

DIM_USERS_SQL = f"""
WITH u AS (SELECT * FROM entity_docs WHERE collection = 'users' AND {_IS_OBJ.format(c='object_value')}),
fs AS (SELECT object_id, min(id) AS first_id FROM u GROUP BY 1),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_id
                     ORDER BY update_ts DESC NULLS LAST, id DESC) AS rn FROM u) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY fs.first_id, l.object_id) AS id, l.object_id AS user_id,
       object_value->>'$.name' AS user_name, object_value->>'$.login' AS user_login
FROM l JOIN fs USING (object_id)
"""

DIM_COURIERS_SQL = f"""
WITH c AS (SELECT * FROM entity_docs WHERE collection = 'couriers' AND {_IS_OBJ.format(c='object_value')}),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY id) AS rn FROM c) WHERE rn = 1)
SELECT row_number() OVER (ORDER BY id, object_id) AS id, object_id AS courier_id,
       object_value->>'$.name' AS courier_name
FROM f
"""

DIM_RESTAURANTS_SCD2_SQL = f"""
WITH r AS (SELECT object_id, update_ts, id, object_value->>'$.name' AS name FROM entity_docs
           WHERE collection = 'restaurants' AND {_IS_OBJ.format(c='object_value')}),
f AS (SELECT *, row_number() OVER w AS rn, lag(name) OVER w AS prev FROM r
      WINDOW w AS (PARTITION BY object_id ORDER BY update_ts NULLS LAST, id)),
s AS (SELECT * FROM f WHERE rn = 1 OR name IS DISTINCT FROM prev)
SELECT object_id AS restaurant_id, name AS restaurant_name, update_ts AS active_from,
       CASE WHEN lead(id) OVER w2 IS NULL THEN TIMESTAMP '2099-12-31 00:00:00' ELSE lead(update_ts) OVER w2 END
         AS active_to
FROM s WINDOW w2 AS (PARTITION BY object_id ORDER BY update_ts NULLS LAST, id)
"""

DIM_PRODUCTS_SCD2_SQL = f"""
WITH r AS (SELECT object_id AS rid, update_ts, id, object_value AS v FROM entity_docs
           WHERE collection = 'restaurants' AND {_IS_OBJ.format(c='object_value')}),
d AS (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY update_ts NULLS LAST, id) AS seq FROM r),
i0 AS (SELECT rid, seq, update_ts, unnest(CAST(v->'$.menu' AS JSON[])) AS m,
              generate_subscripts(CAST(v->'$.menu' AS JSON[]), 1) AS pos FROM d),
i1 AS (SELECT rid, seq, update_ts, m->>'$._id' AS pid, m->>'$.name' AS name,
              CAST(m->>'$.price' AS DECIMAL(14,2)) AS price, m->>'$.category' AS category,
              row_number() OVER (PARTITION BY rid, seq, m->>'$._id' ORDER BY pos) AS rn FROM i0),
i AS (SELECT * FROM i1 WHERE rn = 1),
f AS (SELECT *, lag(seq) OVER w AS pseq, lag(name) OVER w AS pname, lag(price) OVER w AS pprice FROM i
      WINDOW w AS (PARTITION BY rid, pid ORDER BY seq)),
g AS (SELECT *, sum(CASE WHEN pseq IS DISTINCT FROM seq - 1 OR pname IS DISTINCT FROM name
                              OR pprice IS DISTINCT FROM price THEN 1 ELSE 0 END)
                OVER (PARTITION BY rid, pid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ver FROM f),
vv AS (SELECT rid, pid, ver, min(seq) AS s0, max(seq) AS s1 FROM g GROUP BY ALL)
SELECT g.pid AS product_id, g.rid AS restaurant_id, g.name AS product_name, g.price AS product_price,
       g.category, g.update_ts AS active_from, coalesce(d2.update_ts, TIMESTAMP '2099-12-31 00:00:00') AS active_to
FROM vv JOIN g ON g.rid = vv.rid AND g.pid IS NOT DISTINCT FROM vv.pid AND g.seq = vv.s0
LEFT JOIN d d2 ON d2.rid = vv.rid AND d2.seq = vv.s1 + 1
"""

DIM_TIMESTAMPS_SQL = f"""
WITH {_CUR_ORDERS},
t AS (SELECT DISTINCT try_strptime(v->>'$.date', {_TS}) AS ts FROM cur)
SELECT ts, CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month,
       CAST(day(ts) AS SMALLINT) AS day, strftime(ts, '%H:%M:%S') AS time, CAST(ts AS DATE) AS date
FROM t WHERE ts IS NOT NULL
"""

DIM_ORDERS_SQL = f"""
WITH {_CUR_ORDERS}, {_RESOLVED}
SELECT v->>'$._id' AS order_key, v->>'$.final_status' AS order_status, v->>'$.restaurant.id' AS restaurant_id,
       v->>'$.user.id' AS user_id, try_strptime(v->>'$.date', {_TS}) AS order_ts
FROM o WHERE try_strptime(v->>'$.date', {_TS}) IS NOT NULL
"""

_FIRST_DELIVERIES = f"""
fdv AS (SELECT id, object_id, object_value AS v FROM (
          SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY id) AS rn
          FROM delivery_docs WHERE {_IS_OBJ.format(c='object_value')}) WHERE rn = 1),
fd AS (
  SELECT v->>'$.order_id' AS order_id, v->>'$.delivery_id' AS delivery_id, v->>'$.courier_id' AS courier_id,
         date_trunc('second', coalesce(try_strptime(v->>'$.order_ts', '%Y-%m-%d %H:%M:%S.%f'),
                                       try_strptime(v->>'$.order_ts', {_TS}))) AS order_ts,
         v->>'$.address' AS address,
         date_trunc('second', coalesce(try_strptime(v->>'$.delivery_ts', '%Y-%m-%d %H:%M:%S.%f'),
                                       try_strptime(v->>'$.delivery_ts', {_TS}))) AS delivery_ts,
         TRY_CAST(trunc(TRY_CAST(v->>'$.rate' AS DOUBLE)) AS SMALLINT) AS rate,
         CAST(v->>'$.tip_sum' AS DECIMAL(14,2)) AS tip_sum, CAST(v->>'$.sum' AS DECIMAL(14,2)) AS sum
  FROM fdv WHERE v->>'$.courier_id' IN (SELECT object_id FROM entity_docs WHERE collection = 'couriers'))"""

FACT_DELIVERIES_SQL = f"""
WITH {_FIRST_DELIVERIES}
SELECT order_id, delivery_id, courier_id, order_ts, address, delivery_ts, rate, tip_sum, sum FROM fd
"""

FACT_PRODUCT_SALES_SQL = f"""
WITH {_CUR_ORDERS}, {_RESOLVED}, {_LATEST_REST}, {_MENU_ITEMS}, {_SALES}
SELECT order_key, product_id, CAST(cnt AS INTEGER) AS count, price, CAST(total AS DECIMAL(19,5)) AS total_sum,
       CAST(bp AS DECIMAL(19,5)) AS bonus_payment, CAST(bg AS DECIMAL(19,5)) AS bonus_grant
FROM fps
"""

SETTLEMENT_REPORT_SQL = f"""
WITH {_CUR_ORDERS}, {_RESOLVED}, {_LATEST_REST}, {_MENU_ITEMS}, {_SALES},
closed AS (SELECT v->>'$._id' AS order_key, v->>'$.restaurant.id' AS restaurant_id,
                  CAST(try_strptime(v->>'$.date', {_TS}) AS DATE) AS settlement_date
           FROM o WHERE v->>'$.final_status' = 'CLOSED'),
g AS (SELECT restaurant_id, settlement_date, count(DISTINCT order_key) AS oc, sum(total) AS t,
             sum(bp) AS bp, sum(bg) AS bg
      FROM fps JOIN closed USING (order_key) GROUP BY ALL)
SELECT g.restaurant_id, n.name AS restaurant_name, settlement_date, CAST(oc AS INTEGER) AS orders_count,
       CAST(round(t, 2) AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(round(bp, 2) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(round(bg, 2) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(round(t * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(round(t - bp - t * 0.25, 2) AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM g LEFT JOIN (SELECT object_id AS restaurant_id, v->>'$.name' AS name FROM lr) n USING (restaurant_id)
"""

_LEDGER = f"""
WITH {_FIRST_DELIVERIES},
d AS (SELECT * FROM fd WHERE order_id IN (SELECT object_id FROM order_docs)),
cn AS (SELECT object_id AS courier_id, object_value->>'$.name' AS courier_name FROM (
         SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY id) AS rn FROM entity_docs
         WHERE collection = 'couriers' AND {_IS_OBJ.format(c='object_value')}) WHERE rn = 1),
g AS (SELECT {{keys}}, make_date(year(order_ts), 1, 1) AS settlement_year,
             CAST(month(order_ts) AS SMALLINT) AS settlement_month, count(*) AS n, sum(sum) AS total,
             sum(rate) AS rs, count(rate) AS rn, sum(tip_sum) AS tips
      FROM d GROUP BY ALL),
p AS (SELECT *, CASE WHEN rn = 0 THEN NULL
                     WHEN rs < 4 * rn THEN greatest(total * 0.05, 100)
                     WHEN rs * 10 < 45 * rn THEN greatest(total * 0.07, 150)
                     WHEN rs * 10 < 49 * rn THEN greatest(total * 0.08, 175)
                     ELSE greatest(total * 0.10, 200) END AS pay FROM g)
SELECT {{keys}}, courier_name, settlement_year, settlement_month, CAST(n AS INTEGER) AS orders_count,
       CAST(round(total, 2) AS DECIMAL(14,2)) AS orders_total_sum,
       CASE WHEN rn > 0 THEN CAST(CAST((200 * rs + rn) // (2 * rn) AS DECIMAL(10,0)) * 0.01 AS DECIMAL(3,2)) END
         AS rate_avg,
       CAST(round(total * 0.25, 2) AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(round(pay, 2) AS DECIMAL(14,2)) AS courier_order_sum,
       CAST(round(tips, 2) AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(round(pay + tips * 0.95, 2) AS DECIMAL(14,2)) AS courier_reward_sum
FROM p LEFT JOIN cn USING (courier_id)
"""

COURIER_LEDGER_SQL = _LEDGER.replace("{keys}", "order_id, courier_id")
COURIER_LEDGER_MONTHLY_SQL = _LEDGER.replace("{keys}", "courier_id")

DELIVERY_CONSTRAINT_CHECK_SQL = f"""
WITH p AS (SELECT id, object_value AS v, {_IS_OBJ.format(c='object_value')} AS ok FROM delivery_docs),
j AS (SELECT id, v->>'$.order_id' AS order_id, v->>'$.delivery_id' AS delivery_id, v->>'$.courier_id' AS courier_id,
             v->>'$.order_ts' AS order_ts, v->>'$.delivery_ts' AS delivery_ts,
             TRY_CAST(v->>'$.rate' AS DOUBLE) AS rate, TRY_CAST(v->>'$.sum' AS DECIMAL(14,2)) AS sum,
             TRY_CAST(v->>'$.tip_sum' AS DECIMAL(14,2)) AS tip_sum FROM p WHERE ok),
dup AS (SELECT delivery_id FROM j WHERE delivery_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
SELECT id, 'parse' AS rule, CAST(NULL AS VARCHAR) AS order_id, CAST(NULL AS VARCHAR) AS delivery_id FROM p WHERE NOT ok
UNION ALL SELECT id, 'not_null_delivery_id', order_id, delivery_id FROM j WHERE delivery_id IS NULL
UNION ALL SELECT id, 'not_null_courier_id', order_id, delivery_id FROM j WHERE courier_id IS NULL
UNION ALL SELECT id, 'not_null_order_id', order_id, delivery_id FROM j WHERE order_id IS NULL
UNION ALL SELECT id, 'not_null_order_ts', order_id, delivery_id FROM j WHERE order_ts IS NULL
UNION ALL SELECT id, 'not_null_delivery_ts', order_id, delivery_id FROM j WHERE delivery_ts IS NULL
UNION ALL SELECT id, 'not_null_sum', order_id, delivery_id FROM j WHERE sum IS NULL
UNION ALL SELECT id, 'check_rate', order_id, delivery_id FROM j WHERE rate < 1 OR rate > 5
UNION ALL SELECT id, 'check_sum', order_id, delivery_id FROM j WHERE sum < 0
UNION ALL SELECT id, 'check_tip_sum', order_id, delivery_id FROM j WHERE tip_sum < 0
UNION ALL SELECT id, 'unique_delivery_id', order_id, delivery_id FROM j WHERE delivery_id IN (SELECT delivery_id FROM dup)
UNION ALL SELECT id, 'fk_courier', order_id, delivery_id FROM j
  WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT object_id FROM entity_docs WHERE collection = 'couriers')
"""

USER_SURROGATE_KEYS_SQL = """
WITH u AS (SELECT object_id AS user_id, min(update_ts) AS first_seen FROM entity_docs
           WHERE collection = 'users' GROUP BY 1),
l1 AS (SELECT user_id, row_number() OVER (ORDER BY first_seen, user_id) AS id FROM u
       WHERE first_seen < TIMESTAMP '2024-01-01 00:00:00'),
l2 AS (SELECT user_id, (SELECT count(*) FROM l1) + row_number() OVER (ORDER BY first_seen NULLS LAST, user_id) AS id
       FROM u WHERE user_id NOT IN (SELECT user_id FROM l1))
SELECT u.user_id, CAST(coalesce(l1.id, l2.id) AS BIGINT) AS id, first_seen
FROM u LEFT JOIN l1 USING (user_id) LEFT JOIN l2 USING (user_id)
"""

RESTAURANT_MONTHLY_REVENUE_CHANGE_SQL = f"""
WITH {_CUR_ORDERS},
c AS (SELECT v->>'$.restaurant.id' AS restaurant_id, CAST(v->>'$.cost' AS DECIMAL(14,2)) AS cost,
             CAST(date_trunc('month', CAST(try_strptime(v->>'$.date', {_TS}) AS DATE)) AS DATE) AS month
      FROM cur WHERE v->>'$.final_status' = 'CLOSED'),
g AS (SELECT restaurant_id, month, sum(cost) AS revenue FROM c
      WHERE cost IS NOT NULL AND restaurant_id IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(revenue) OVER (PARTITION BY restaurant_id ORDER BY month) AS prev FROM g),
q AS (SELECT *, CAST((revenue - prev) * 100 AS HUGEINT) * 10000 AS num, CAST(prev * 100 AS HUGEINT) AS den FROM l)
SELECT restaurant_id, month, CAST(revenue AS DECIMAL(18,2)) AS revenue, CAST(prev AS DECIMAL(18,2)) AS prev_revenue,
       CASE WHEN den <> 0 THEN CAST(CAST(sign(num) * sign(den) * ((abs(num) * 2 + abs(den)) // (2 * abs(den)))
                                       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS change_pct
FROM q
"""

LARGEST_MENU_CATEGORY_SQL = f"""
WITH {_LATEST_REST}, {_MENU_ITEMS},
c AS (SELECT restaurant_id, restaurant_name, count(DISTINCT m->>'$._id') AS item_count FROM mi
      WHERE m->>'$.category' = 'Пицца' GROUP BY ALL)
SELECT restaurant_id, restaurant_name, item_count FROM c
WHERE item_count = (SELECT max(item_count) FROM c) AND item_count >= 1
"""

PRICIEST_MENU_ITEM_SQL = f"""
WITH {_LATEST_REST}, {_MENU_ITEMS},
it AS (SELECT restaurant_id, restaurant_name, pos, m->>'$._id' AS item_id, m->>'$.name' AS item_name,
              CAST(m->>'$.price' AS DECIMAL(14,2)) AS price FROM mi WHERE m->>'$.category' = 'Пицца'),
mx AS (SELECT restaurant_id, max(price) AS mp FROM it GROUP BY 1),
h AS (SELECT it.*, row_number() OVER (PARTITION BY it.restaurant_id, item_id ORDER BY pos) AS rn
      FROM it JOIN mx ON it.restaurant_id = mx.restaurant_id AND it.price = mx.mp)
SELECT restaurant_id, restaurant_name, item_id, item_name, CAST(round(price, 0) AS INTEGER) AS price FROM h WHERE rn = 1
"""

REPRICE_MENU_ITEM_SQL = f"""
WITH {_LATEST_REST}, {_MENU_ITEMS},
it AS (SELECT restaurant_id, pos, m->>'$._id' AS item_id, m->>'$.name' AS item_name,
              CAST(m->>'$.price' AS DECIMAL(14,2)) AS old_price,
              row_number() OVER (PARTITION BY restaurant_id, m->>'$._id' ORDER BY pos) AS rn
       FROM mi WHERE m->>'$.category' = 'Напитки' AND lower(m->>'$.name') LIKE '%latte%')
SELECT restaurant_id, item_id, item_name, old_price, CAST(round(old_price * 1.2, 2) AS DECIMAL(14,2)) AS new_price
FROM it WHERE rn = 1
"""

ORDER_INCREMENTAL_BATCHES_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY update_ts, id) AS rk FROM order_docs),
w AS (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, id DESC) AS rn FROM r)
SELECT object_id, id, update_ts, object_value, CAST((rk - 1) // 10000 + 1 AS INTEGER) AS batch_no FROM w WHERE rn = 1
"""

DELIVERY_STAGING_LOAD_SQL = """
WITH e AS (SELECT * FROM entity_docs)
SELECT 'orders' AS source, object_id, object_value, update_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC NULLS LAST, id DESC) AS rn
  FROM order_docs WHERE object_type = 'order') WHERE rn = 1
UNION ALL
SELECT collection, object_id, object_value, update_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY collection, object_id ORDER BY update_ts DESC NULLS LAST, id DESC) AS rn
  FROM e WHERE collection IN ('users', 'restaurants')) WHERE rn = 1
UNION ALL
SELECT 'couriers', object_id, object_value, CAST(NULL AS TIMESTAMP) FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY id) AS rn FROM e WHERE collection = 'couriers')
  WHERE rn = 1
UNION ALL
SELECT 'deliveries', object_id, object_value, CAST(NULL AS TIMESTAMP) FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY id) AS rn FROM delivery_docs) WHERE rn = 1
UNION ALL
SELECT 'bonus_events', CAST(id AS VARCHAR), event_value, event_ts FROM bonus_events
"""

_DATED = ("collection = 'restaurants'", "collection = 'restaurants' AND update_ts IS NOT NULL")

DELIVERY_WAREHOUSE_LOAD_SQL = f"""
WITH {_CUR_ORDERS},
rv AS ({DIM_RESTAURANTS_SCD2_SQL.replace(*_DATED)}),
pv AS ({DIM_PRODUCTS_SCD2_SQL.replace(*_DATED)}),
uf AS (SELECT object_id AS user_id, min(update_ts) AS known_from FROM entity_docs
       WHERE collection = 'users' AND {_IS_OBJ.format(c='object_value')} GROUP BY 1),
items AS (SELECT v->>'$._id' AS order_key, v->>'$.user.id' AS user_id, v->>'$.restaurant.id' AS restaurant_id,
                 CAST(CAST(update_ts AS DATE) + 1 AS TIMESTAMP) AS day_end,
                 unnest(CAST(v->'$.order_items' AS JSON[])) AS it FROM cur WHERE update_ts IS NOT NULL),
s AS (SELECT order_key, user_id, restaurant_id, day_end, it->>'$.id' AS product_id,
             sum(CAST(it->>'$.quantity' AS INTEGER)) AS cnt,
             sum(CAST(it->>'$.quantity' AS INTEGER) * CAST(it->>'$.price' AS DECIMAL(19,5))) AS total
      FROM items GROUP BY ALL),
b AS (SELECT event_value->>'$.order_id' AS order_key,
             unnest(CAST(event_value->'$.product_payments' AS JSON[])) AS pp
      FROM bonus_events WHERE event_type = 'bonus_transaction' AND {_IS_OBJ.format(c='event_value')}),
bs AS (SELECT order_key, pp->>'$.product_id' AS product_id,
              sum(CAST(pp->>'$.bonus_payment' AS DECIMAL(19,5))) AS bp,
              sum(CAST(pp->>'$.bonus_grant' AS DECIMAL(19,5))) AS bg FROM b GROUP BY ALL)
SELECT s.order_key, s.product_id, s.restaurant_id, rv.restaurant_name, rv.active_from AS restaurant_from,
       pv.product_name, pv.product_price, pv.active_from AS product_from, CAST(cnt AS INTEGER) AS count,
       CAST(total AS DECIMAL(19,5)) AS total_sum, CAST(bp AS DECIMAL(19,5)) AS bonus_payment,
       CAST(bg AS DECIMAL(19,5)) AS bonus_grant
FROM s JOIN uf ON uf.user_id = s.user_id AND uf.known_from < day_end
JOIN rv ON rv.restaurant_id = s.restaurant_id AND rv.active_from < day_end AND rv.active_to >= day_end
JOIN pv ON pv.restaurant_id = s.restaurant_id AND pv.product_id = s.product_id
       AND pv.active_from < day_end AND pv.active_to >= day_end
JOIN bs ON bs.order_key = s.order_key AND bs.product_id = s.product_id
"""

ORDER_SOURCE_RECONCILIATION_SQL = f"""
WITH {_CUR_ORDERS},
fdv AS (SELECT object_id, object_value AS v FROM (
          SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY id) AS rn
          FROM delivery_docs WHERE {_IS_OBJ.format(c='object_value')}) WHERE rn = 1),
o AS (SELECT object_id AS order_id, count(*) AS n FROM order_docs WHERE object_type = 'order' GROUP BY 1),
d AS (SELECT object_id AS order_id, count(*) AS n FROM delivery_docs GROUP BY 1),
b AS (SELECT event_value->>'$.order_id' AS order_id, count(*) AS n FROM bonus_events
      WHERE event_type = 'bonus_transaction' AND {_IS_OBJ.format(c='event_value')}
        AND event_value->>'$.order_id' IS NOT NULL GROUP BY 1),
ids AS (SELECT order_id FROM o UNION SELECT order_id FROM d UNION SELECT order_id FROM b)
SELECT order_id, coalesce(o.n, 0) AS order_rows, coalesce(d.n, 0) AS delivery_rows, coalesce(b.n, 0) AS bonus_rows,
       cur.v->>'$.final_status' AS order_status, CAST(cur.v->>'$.cost' AS DECIMAL(14,2)) AS order_cost,
       CAST(fdv.v->>'$.sum' AS DECIMAL(14,2)) AS delivery_sum,
       CAST(fdv.v->>'$.sum' AS DECIMAL(14,2)) - CAST(cur.v->>'$.cost' AS DECIMAL(14,2)) AS amount_difference
FROM ids LEFT JOIN o USING (order_id) LEFT JOIN d USING (order_id) LEFT JOIN b USING (order_id)
LEFT JOIN cur ON cur.object_id = order_id LEFT JOIN fdv ON fdv.object_id = order_id
"""
