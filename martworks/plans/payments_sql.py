"""DuckDB SQL stating what the payment queries return (views named after
the raw tables transactions and currency_rates)."""

_DONE = "status = 'done' AND account_number_from > 0"

CONVERT_CURRENCY_SQL = f"""
WITH t AS (SELECT operation_id, account_number_from, currency_code, transaction_dt, amount
           FROM transactions WHERE {_DONE}),
j AS (SELECT t.*, CAST(1 AS DECIMAL(5,3)) AS rate FROM t WHERE currency_code = 420
      UNION ALL
      SELECT t.*, r.currency_with_div AS rate FROM t JOIN currency_rates r
        ON r.currency_code = t.currency_code AND r.currency_code_with = 420
       AND CAST(r.date_update AS DATE) = CAST(t.transaction_dt AS DATE)
      WHERE t.currency_code <> 420)
SELECT operation_id, account_number_from, currency_code, transaction_dt, amount, rate,
       CAST(CAST(amount AS DECIMAL(20,0)) * rate / 100 AS DECIMAL(24,5)) AS amount_quote
FROM j
"""

_METRICS = f"""
WITH j AS (SELECT CAST(r.date_update AS DATE) AS date_update, t.currency_code AS currency_from,
                  t.account_number_from, CAST(t.amount AS DECIMAL(20,0)) * r.currency_with_div AS x
           FROM transactions t JOIN currency_rates r
             ON r.currency_code = t.currency_code AND CAST(r.date_update AS DATE) = CAST(t.transaction_dt AS DATE)
           WHERE t.{_DONE.replace(' AND ', ' AND t.')} {{extra}}),
g AS (SELECT date_update, currency_from, CAST(sum(x) * 1000 AS HUGEINT) AS s, count(*) AS n,
             count(DISTINCT account_number_from) AS a FROM j GROUP BY ALL)
SELECT date_update, currency_from,
       CAST(CAST(sign(s) * ((abs(s) * 2 + 100) // 200) AS DECIMAL(38,0)) * 0.001 AS DECIMAL(18,3)) AS amount_total,
       CAST(n AS BIGINT) AS cnt_transactions,
       CAST(CAST((n * 200 + a) // (2 * a) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS avg_transactions_per_account,
       CAST(a AS BIGINT) AS cnt_accounts_make_transactions
FROM g
"""

CURRENCY_DAILY_METRICS_SQL = _METRICS.replace("{extra}", "")
CURRENCY_METRICS_BACKFILL_SQL = _METRICS.replace(
    "{extra}", "AND CAST(t.transaction_dt AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'")

OPERATION_FINAL_STATUS_SQL = """
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt
FROM (SELECT *, row_number() OVER (PARTITION BY operation_id ORDER BY transaction_dt DESC, status DESC) AS rn
      FROM transactions) WHERE rn = 1
"""

TRANSACTIONS_AGE_TIERED_LAYOUT_SQL = """
WITH d AS (SELECT CAST(transaction_dt AS DATE) AS d, 2024 - year(transaction_dt) AS y,
                  (2024 - year(transaction_dt)) * 12 + 6 - month(transaction_dt) AS m FROM transactions)
SELECT CASE WHEN y >= 2 THEN 'year' WHEN m >= 3 THEN 'month' ELSE 'day' END AS tier,
       CAST(CASE WHEN y >= 2 THEN date_trunc('year', d) WHEN m >= 3 THEN date_trunc('month', d) ELSE d END AS DATE)
         AS partition_start,
       count(*) AS rows
FROM d GROUP BY ALL
"""

TRANSACTIONS_CLUSTERED_WRITE_SQL = """
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status, transaction_type,
       amount, transaction_dt FROM transactions
"""

TRANSACTIONS_DAILY_EXTRACT_SQL = """
SELECT CAST(transaction_dt AS DATE) AS extract_date, operation_id, account_number_from, account_number_to,
       currency_code, country, status, transaction_type, amount, transaction_dt FROM transactions
"""

ACCOUNT_PEAK_OUTFLOW_SQL = f"""
WITH f AS ({OPERATION_FINAL_STATUS_SQL}),
o AS (SELECT *, CAST(transaction_dt AS DATE) AS d FROM f WHERE {_DONE}),
r AS (SELECT currency_code, CAST(date_update AS DATE) AS d, max(currency_with_div) AS rate FROM currency_rates
      WHERE currency_code_with = 420 GROUP BY ALL),
p AS (SELECT o.*, CASE WHEN o.currency_code = 420 THEN 1 ELSE r.rate END AS used
      FROM o ASOF LEFT JOIN r ON o.currency_code = r.currency_code AND o.d >= r.d),
v AS (SELECT account_number_from, transaction_dt, CAST(CAST(amount AS DECIMAL(20,0)) * CAST(used * 1000 AS BIGINT) AS HUGEINT) AS x
      FROM p WHERE used IS NOT NULL),
w AS (SELECT account_number_from, transaction_dt, sum(x) OVER s AS total, count(*) OVER s AS n FROM v
      WINDOW s AS (PARTITION BY account_number_from ORDER BY transaction_dt
                   RANGE BETWEEN INTERVAL '23 hours 59 minutes 59.999999 seconds' PRECEDING AND CURRENT ROW))
SELECT account_number_from, CAST(max(total) AS DECIMAL(33,0)) * 0.00001 AS peak_amount,
       arg_min(transaction_dt, (-total, transaction_dt)) AS peak_ts, arg_min(n, (-total, transaction_dt)) AS peak_operations
FROM w GROUP BY 1
"""
