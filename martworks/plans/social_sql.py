"""DuckDB SQL stating what the social-network queries return (views named
after the raw tables chat_users, chat_groups, dialogs and group_log)."""

CHAT_USERS_CLEAN_SQL = """
WITH t AS (SELECT id, trim(chat_name, ' ') AS n, registration_dt, trim(country, ' ') AS c, age FROM chat_users)
SELECT id, CASE WHEN lower(n) IN ('', 'null') THEN NULL ELSE n END AS chat_name, registration_dt,
       CASE WHEN lower(c) IN ('', 'null') THEN NULL
            ELSE array_to_string(list_transform(string_split(lower(c), ' '),
                                                lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END AS country,
       age
FROM t
"""

SOCIAL_STAGE_FILES_SQL = """
SELECT 'chat_users' AS source, count(*) AS rows_read, count(*) AS rows_staged FROM chat_users
UNION ALL SELECT 'chat_groups', count(*), count(*) FROM chat_groups
UNION ALL SELECT 'dialogs', count(*), count(*) FROM dialogs
UNION ALL SELECT 'group_log', count(*), count(*) FROM group_log
"""

# Without the hash column hk, which DuckDB cannot compute.
VAULT_HUBS_SQL = """
SELECT 'users' AS hub, id AS business_key, registration_dt, 's3' AS load_src FROM chat_users
UNION ALL SELECT 'groups', id, registration_dt, 's3' FROM chat_groups
UNION ALL SELECT 'dialogs', message_id, message_ts, 's3' FROM dialogs
"""

VAULT_LINKS_SQL = """
SELECT DISTINCT 'admins' AS link, id AS left_key, admin_id AS right_key FROM chat_groups
  WHERE admin_id IN (SELECT id FROM chat_users)
UNION SELECT DISTINCT 'groups_dialogs', message_id,
  CASE WHEN message_group IN (SELECT id FROM chat_groups) THEN message_group ELSE -1 END FROM dialogs
UNION SELECT DISTINCT 'user_message', message_from, message_id FROM dialogs
  WHERE message_from IN (SELECT id FROM chat_users)
UNION SELECT DISTINCT 'user_group_activity', user_id, group_id FROM group_log
  WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
"""

VAULT_USER_SATELLITES_SQL = "SELECT id AS user_id, chat_name, country, age, 's3' AS load_src FROM chat_users"

VAULT_GROUP_SATELLITES_SQL = """
SELECT id AS group_id, group_name, is_private, admin_id,
       CASE WHEN admin_id IN (SELECT id FROM chat_users) THEN true END AS is_admin,
       CASE WHEN admin_id IN (SELECT id FROM chat_users) THEN registration_dt END AS admin_from,
       's3' AS load_src
FROM chat_groups
"""

VAULT_AUTH_HISTORY_SQL = """
SELECT user_id, group_id, event, datetime AS event_dt, min(user_id_from) AS user_id_from FROM group_log
WHERE user_id IN (SELECT id FROM chat_users) AND group_id IN (SELECT id FROM chat_groups)
GROUP BY ALL
"""

_AUTHORS = """
au AS (SELECT message_group AS group_id, count(DISTINCT message_from) AS a FROM dialogs
       WHERE message_group IS NOT NULL AND message_from IN (SELECT id FROM chat_users) GROUP BY 1)"""

GROUP_CONVERSION_TOP10_SQL = f"""
WITH p AS (SELECT g.group_id, u.registration_dt, count(DISTINCT g.user_id) AS c FROM group_log g
           JOIN chat_users u ON u.id = g.user_id
           WHERE g.event = 'add' AND u.registration_dt IS NOT NULL AND g.group_id IN (SELECT id FROM chat_groups)
           GROUP BY ALL ORDER BY registration_dt, group_id LIMIT 10), {_AUTHORS}
SELECT group_id, registration_dt, CAST(c AS BIGINT) AS cnt_added_users,
       CAST(a AS BIGINT) AS cnt_users_in_group_with_messages,
       CAST(CAST((c * 20000 + a) // (2 * a) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS group_conversion
FROM p JOIN au USING (group_id)
"""

GROUP_CONVERSION_BY_GROUP_AGE_SQL = f"""
WITH o AS (SELECT id AS group_id, registration_dt FROM chat_groups ORDER BY registration_dt, id LIMIT 10),
ad AS (SELECT group_id, count(DISTINCT user_id) AS c FROM group_log
       WHERE event = 'add' AND user_id IN (SELECT id FROM chat_users) GROUP BY 1), {_AUTHORS}
SELECT o.group_id, o.registration_dt, CAST(coalesce(c, 0) AS BIGINT) AS cnt_added_users,
       CAST(coalesce(a, 0) AS BIGINT) AS cnt_users_in_group_with_messages,
       CASE WHEN coalesce(c, 0) > 0 THEN
         CAST(CAST((coalesce(a, 0) * 20000 + c) // (2 * c) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END
         AS group_conversion
FROM o LEFT JOIN ad USING (group_id) LEFT JOIN au USING (group_id)
"""

MESSAGE_SEQUENCE_SQL = "SELECT message_id, row_number() OVER (ORDER BY message_ts, message_id) AS seq FROM dialogs"
