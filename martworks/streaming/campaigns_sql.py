"""DuckDB SQL stating what the campaign queries return (trigger times aside)."""

from martworks.plans.delivery_sql import DIM_ORDERS_SQL

_ACTIVE = """
m AS (SELECT id, CAST(floor(epoch(received_ts)) AS BIGINT) AS arrived, value AS v FROM campaign_messages
      WHERE coalesce(try(json_type(value)) = 'OBJECT', false)),
act AS (SELECT id, arrived, v->>'$.restaurant_id' AS restaurant_id, v->>'$.adv_campaign_id' AS adv_campaign_id, v,
               CAST(v->>'$.adv_campaign_datetime_start' AS BIGINT) AS s, CAST(v->>'$.adv_campaign_datetime_end' AS BIGINT) AS e
        FROM m WHERE arrived BETWEEN CAST(v->>'$.adv_campaign_datetime_start' AS BIGINT) AND CAST(v->>'$.adv_campaign_datetime_end' AS BIGINT)
          AND v->>'$.restaurant_id' IS NOT NULL)"""

CAMPAIGN_FEEDBACK_SQL = f"""
WITH {_ACTIVE}
SELECT restaurant_id, adv_campaign_id, v->>'$.adv_campaign_content' AS adv_campaign_content,
       v->>'$.adv_campaign_owner' AS adv_campaign_owner, v->>'$.adv_campaign_owner_contact' AS adv_campaign_owner_contact,
       s AS adv_campaign_datetime_start, e AS adv_campaign_datetime_end,
       CAST(v->>'$.datetime_created' AS BIGINT) AS datetime_created, client_id, CAST(NULL AS VARCHAR) AS feedback
FROM act JOIN restaurant_subscribers USING (restaurant_id)
"""

CAMPAIGN_CONVERSION_SQL = f"""
WITH {_ACTIVE},
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY adv_campaign_id ORDER BY id) AS rn FROM act
                     WHERE adv_campaign_id IS NOT NULL) WHERE rn = 1),
sub AS (SELECT DISTINCT restaurant_id, client_id FROM restaurant_subscribers),
n AS (SELECT restaurant_id, count(*) AS reached FROM sub GROUP BY 1),
o AS ({DIM_ORDERS_SQL}),
cost AS (SELECT object_value->>'$._id' AS order_key, CAST(object_value->>'$.cost' AS DECIMAL(14,2)) AS cost FROM (
           SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC NULLS LAST, id DESC) AS rn FROM order_docs
           WHERE object_type = 'order' AND coalesce(try(json_type(object_value)) = 'OBJECT', false)) WHERE rn = 1),
w AS (SELECT adv_campaign_id, count(DISTINCT user_id) AS ordering, count(*) AS orders, sum(coalesce(cost, 0)) AS revenue
      FROM c JOIN o ON o.restaurant_id = c.restaurant_id AND order_status = 'CLOSED' AND epoch(order_ts) BETWEEN arrived AND e
      JOIN sub ON sub.restaurant_id = o.restaurant_id AND client_id = user_id JOIN cost USING (order_key) GROUP BY 1)
SELECT adv_campaign_id, c.restaurant_id, coalesce(reached, 0) AS clients_reached, coalesce(ordering, 0) AS clients_ordering,
       coalesce(orders, 0) AS orders_count, CAST(coalesce(revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN reached > 0 THEN CAST(round(coalesce(ordering, 0) * 100::DECIMAL(18,6) / reached, 2) AS DECIMAL(5,2)) END AS conversion
FROM c LEFT JOIN n ON n.restaurant_id = c.restaurant_id LEFT JOIN w USING (adv_campaign_id)
"""
