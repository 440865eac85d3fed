"""DuckDB SQL stating what the geo queries return (views geo_events and
geo_cities).  Distances are brute force here: every event against every
city and every subscriber pair of a channel."""


def _hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    a = (f"least(greatest(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2), 0), 1)")
    return f"(2 * 6371.0 * atan2(sqrt({a}), sqrt(1 - {a})))"


_ENRICHED = f"""
c AS (SELECT CAST(id AS BIGINT) AS k, id, city, CAST(replace(lat, ',', '.') AS DOUBLE) AS clat,
             CAST(replace(lng, ',', '.') AS DOUBLE) AS clon FROM geo_cities),
ev AS (SELECT row_number() OVER () AS rid, * FROM geo_events),
dd AS (SELECT ev.rid, c.k, c.id, c.city, {_hav('ev.lat', 'ev.lon', 'c.clat', 'c.clon')} AS dist
       FROM ev, c WHERE ev.lat IS NOT NULL AND ev.lon IS NOT NULL),
md AS (SELECT rid, min(dist) AS m FROM dd GROUP BY rid),
bb AS (SELECT dd.rid, arg_min(dd.id, dd.k) AS city_id, arg_min(dd.city, dd.k) AS city
       FROM dd JOIN md USING (rid) WHERE dist <= m + 1e-6 GROUP BY dd.rid),
en AS (SELECT ev.event, ev.event_type, ev.lat, ev.lon, bb.city_id, bb.city, ev.date FROM ev LEFT JOIN bb USING (rid))"""

GEO_EVENTS_NEAREST_CITY_SQL = f"WITH {_ENRICHED} SELECT * FROM en"

_TSF = "coalesce(try_strptime({c}, '%Y-%m-%d %H:%M:%S.%f'), try_strptime({c}, '%Y-%m-%d %H:%M:%S'))"

USER_GEO_MART_SQL = f"""
WITH {_ENRICHED},
e AS (SELECT event.message_from AS user_id, event.message_id AS mid, {_TSF.format(c='event.message_ts')} AS ts, city
      FROM en WHERE event.message_from IS NOT NULL),
e2 AS (SELECT * FROM e WHERE ts IS NOT NULL),
lst AS (SELECT user_id, city AS act_city, ts AS local_time FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, mid DESC NULLS LAST, city DESC NULLS LAST)
            AS rn FROM e2)
        WHERE rn = 1),
pc AS (SELECT user_id, city, count(*) OVER (PARTITION BY user_id, city) AS n,
              row_number() OVER (PARTITION BY user_id, city ORDER BY ts DESC, mid DESC NULLS LAST) AS rk, ts, mid FROM e2),
hm AS (SELECT user_id, city AS home_city FROM (
         SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, ts DESC, mid DESC NULLS LAST,
                                      city DESC NULLS LAST) AS r2
         FROM pc WHERE rk = 1) WHERE r2 = 1),
tr AS (SELECT user_id, coalesce(list(city ORDER BY ts, mid NULLS FIRST, city NULLS FIRST)
                                   FILTER (WHERE city IS NOT NULL), [])
              AS travel_array FROM e2 GROUP BY 1)
SELECT user_id, act_city, local_time, home_city, travel_array, CAST(len(travel_array) AS INTEGER) AS travel_count
FROM lst JOIN hm USING (user_id) JOIN tr USING (user_id)
"""

_TS = "try_strptime({c}, '%Y-%m-%d %H:%M:%S')"

ZONE_ACTIVITY_MART_SQL = f"""
WITH {_ENRICHED},
ee AS (SELECT event.message_from AS s, city_id AS zone_id FROM en WHERE city_id IS NOT NULL),
aa AS (SELECT event.message_from AS s, event_type AS t, month({_TS.format(c='event.datetime')}) AS m,
              weekofyear({_TS.format(c='event.datetime')}) AS w FROM geo_events WHERE event.message_from IS NOT NULL),
p AS (SELECT ee.zone_id, aa.t, coalesce(aa.m, 0) AS m, coalesce(aa.w, 0) AS w FROM ee LEFT JOIN aa ON ee.s = aa.s),
ms AS (SELECT DISTINCT zone_id, m FROM p), ws AS (SELECT DISTINCT zone_id, w FROM p),
mc AS (SELECT zone_id, m, count(*) FILTER (WHERE t = 'message') AS mm, count(*) FILTER (WHERE t = 'reaction') AS mr,
              count(*) FILTER (WHERE t = 'subscription') AS msu, count(*) FILTER (WHERE t = 'user') AS mu
       FROM p GROUP BY ALL),
wc AS (SELECT zone_id, w, count(*) FILTER (WHERE t = 'message') AS wm, count(*) FILTER (WHERE t = 'reaction') AS wr,
              count(*) FILTER (WHERE t = 'subscription') AS wsu, count(*) FILTER (WHERE t = 'user') AS wu
       FROM p GROUP BY ALL)
SELECT CAST(ms.m AS INTEGER) AS month, CAST(ws.w AS INTEGER) AS week, zone_id,
       coalesce(wm, 0) AS week_message, coalesce(wr, 0) AS week_reaction, coalesce(wsu, 0) AS week_subscription,
       coalesce(wu, 0) AS week_user, coalesce(mm, 0) AS month_message, coalesce(mr, 0) AS month_reaction,
       coalesce(msu, 0) AS month_subscription, coalesce(mu, 0) AS month_user
FROM ms JOIN ws USING (zone_id) LEFT JOIN mc USING (zone_id, m) LEFT JOIN wc USING (zone_id, w)
"""

ZONE_ACTIVITY_PER_EVENT_SQL = f"""
WITH {_ENRICHED},
e AS (SELECT city_id AS zone_id, event_type AS t, {_TS.format(c='event.datetime')} AS ts FROM en
      WHERE city_id IS NOT NULL),
e2 AS (SELECT zone_id, t, CAST(date_trunc('month', ts) AS DATE) AS month,
              CAST(date_trunc('week', ts) AS DATE) AS week FROM e WHERE ts IS NOT NULL),
wk AS (SELECT zone_id, month, week, count(*) FILTER (WHERE t = 'message') AS week_message,
              count(*) FILTER (WHERE t = 'reaction') AS week_reaction,
              count(*) FILTER (WHERE t = 'subscription') AS week_subscription,
              count(*) FILTER (WHERE t = 'user') AS week_user FROM e2 GROUP BY ALL),
mo AS (SELECT zone_id, month, count(*) FILTER (WHERE t = 'message') AS month_message,
              count(*) FILTER (WHERE t = 'reaction') AS month_reaction,
              count(*) FILTER (WHERE t = 'subscription') AS month_subscription,
              count(*) FILTER (WHERE t = 'user') AS month_user FROM e2 GROUP BY ALL)
SELECT zone_id, month, week, week_message, week_reaction, week_subscription, week_user,
       month_message, month_reaction, month_subscription, month_user
FROM wk JOIN mo USING (zone_id, month)
"""

FRIEND_RECOMMENDATIONS_SQL = f"""
WITH {_ENRICHED},
subs AS (SELECT DISTINCT event.subscription_channel AS ch, event.subscription_user AS u FROM geo_events
         WHERE event_type = 'subscription' AND event.subscription_channel IS NOT NULL
           AND event.subscription_user IS NOT NULL),
pos AS (SELECT * FROM (
          SELECT event.message_from AS u, event.datetime AS dt, lat, lon, city_id,
                 row_number() OVER (PARTITION BY event.message_from
                                    ORDER BY event.datetime DESC NULLS LAST, event.message_id DESC NULLS LAST,
                                             lat ASC, lon ASC) AS rn
          FROM en WHERE event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1),
sp AS (SELECT ch, u, dt, lat, lon, city_id FROM subs JOIN pos USING (u))
SELECT DISTINCT a.u AS user_left, b.u AS user_right, a.dt AS processed_dttm, a.city_id AS zone_id, a.dt AS local_time
FROM sp a JOIN sp b ON a.ch = b.ch AND a.u < b.u
WHERE {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1.0
"""

GEO_DAILY_RUN_SQL = f"""
WITH {_ENRICHED},
ct AS (SELECT date, city_id, min(city) AS city, count(*) AS events_count FROM en WHERE city_id IS NOT NULL GROUP BY ALL),
msg AS (SELECT date, event.message_from AS u, event.message_id AS mid, city, city_id, {_TSF.format(c='event.message_ts')} AS ts FROM en
      WHERE event.message_from IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY date, u ORDER BY ts DESC, mid DESC NULLS LAST, city DESC NULLS LAST) AS rn
                     FROM msg WHERE ts IS NOT NULL) WHERE rn = 1),
au AS (SELECT date, city_id, count(*) AS active_users FROM l GROUP BY ALL),
subs AS (SELECT DISTINCT date, event.subscription_channel AS ch, event.subscription_user AS u FROM geo_events
         WHERE event_type = 'subscription' AND event.subscription_channel IS NOT NULL AND event.subscription_user IS NOT NULL),
pos AS (SELECT * FROM (
          SELECT date, event.message_from AS u, lat, lon, city_id,
                 row_number() OVER (PARTITION BY date, event.message_from ORDER BY event.datetime DESC NULLS LAST,
                                    event.message_id DESC NULLS LAST, lat ASC, lon ASC) AS rn
          FROM en WHERE event.message_from IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1),
sp AS (SELECT * FROM subs JOIN pos USING (date, u)),
f AS (SELECT date, city_id, count(*) AS friend_pairs FROM (
        SELECT DISTINCT a.date, a.u, b.u AS v, a.city_id FROM sp a JOIN sp b ON a.date = b.date AND a.ch = b.ch AND a.u < b.u
        WHERE {_hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} <= 1.0) GROUP BY ALL)
SELECT date, city_id, city, events_count, coalesce(active_users, 0) AS active_users, coalesce(friend_pairs, 0) AS friend_pairs
FROM ct LEFT JOIN au USING (date, city_id) LEFT JOIN f USING (date, city_id)
"""
