"""DuckDB statements of query results, used to test the Spark plans.

Each statement reads the tables as views under their own names.  Statements
over valid events start from the WITH list in valid_events.sql.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

VALID_EVENTS_CTE = (_HERE / "valid_events.sql").read_text()

INGEST_APP_EVENTS_SQL = VALID_EVENTS_CTE + "SELECT * FROM valid_events"

QUARANTINE_APP_RECORDS_SQL = VALID_EVENTS_CTE + """
SELECT "partition", "offset", any_value("timestamp") AS "timestamp",
       any_value(key) AS key, any_value(value) AS value,
       any_value(reason) AS reason
FROM checked WHERE reason IS NOT NULL
GROUP BY "partition", "offset"
"""

DAILY_ACTIVE_USERS_SQL = VALID_EVENTS_CTE + """
SELECT CAST(event_time AS DATE) AS day, count(DISTINCT user_id) AS n_users,
       count(DISTINCT anon_id) AS n_devices, count(*) AS n_events
FROM valid_events GROUP BY 1
"""

HOURLY_EVENT_METRICS_SQL = VALID_EVENTS_CTE + """
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       count(DISTINCT session_id) AS n_sessions
FROM valid_events GROUP BY 1, 2, 3
"""

ERROR_EVENTS_SQL = VALID_EVENTS_CTE + """
SELECT event_id, event_time, error_code, user_id, os, app_version, page,
       date_trunc('hour', event_time) AS hour
FROM valid_events WHERE event_type = 'app_error'
"""

CONSUMER_OFFSET_GAPS_SQL = """
WITH per_offset AS (
    SELECT topic, "partition", "offset", count(*) AS c
    FROM app_records GROUP BY ALL
)
SELECT topic, "partition", min("offset") AS min_offset,
       max("offset") AS max_offset, sum(c)::BIGINT AS n_rows,
       count(*) AS n_offsets, count(*) FILTER (WHERE c > 1) AS n_replayed,
       max("offset") - min("offset") + 1 - count(*) AS n_missing
FROM per_offset GROUP BY ALL
"""

MINUTE_THROUGHPUT_SQL = """
SELECT date_trunc('minute', "timestamp") AS window_start,
       date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE AS window_end,
       "partition", count(*) AS n_messages,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS n_bytes,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM app_records GROUP BY ALL
"""

PAYMENT_LANDING_INGEST_SQL = """
WITH n AS (
    SELECT * REPLACE (lower(trim(status)) AS status,
                      upper(trim(currency)) AS currency)
    FROM payment_updates
)
SELECT DISTINCT ON (payment_id, update_seq) *
FROM n
WHERE status IN ('created', 'authorized', 'captured', 'failed', 'refunded')
  AND update_seq >= 1 AND event_time IS NOT NULL
  AND (amount IS NOT NULL OR status = 'failed')
"""

USER_RUNNING_TOTALS_SQL = VALID_EVENTS_CTE + """
SELECT user_id, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'checkout_started') AS n_checkouts,
       count(DISTINCT session_id) AS n_sessions,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM valid_events WHERE user_id IS NOT NULL GROUP BY user_id
"""



# Valid payment updates, one per (payment_id, update_seq).
VALID_UPDATES_CTE = """
WITH norm_updates AS (
    SELECT * REPLACE (lower(trim(status)) AS status,
                      upper(trim(currency)) AS currency)
    FROM payment_updates
),
valid_updates AS (
    SELECT DISTINCT ON (payment_id, update_seq) * FROM norm_updates
    WHERE status IN ('created', 'authorized', 'captured', 'failed', 'refunded')
      AND update_seq >= 1 AND event_time IS NOT NULL
      AND (amount IS NOT NULL OR status = 'failed')
),
status_rows AS (
    SELECT payment_id,
           arg_max(status, update_seq) AS status,
           max(update_seq) AS update_seq,
           arg_max(amount, CASE WHEN amount IS NOT NULL THEN update_seq END)
               AS amount,
           arg_max(currency, CASE WHEN currency IS NOT NULL THEN update_seq END)
               AS currency,
           max(user_id) AS user_id,
           max(checkout_event_id) AS checkout_event_id,
           max(CASE WHEN update_seq = 1 THEN event_time END) AS created_at,
           arg_max(event_time, update_seq) AS updated_at,
           count(DISTINCT update_seq) AS n_updates
    FROM valid_updates GROUP BY payment_id
),
rates AS (
    SELECT currency, valid_from,
           arg_max(rate_to_eur, published_at) AS rate
    FROM fx_rates GROUP BY currency, valid_from
),
captures AS (SELECT * FROM valid_updates WHERE status = 'captured'),
captures_eur AS (
    SELECT c.payment_id, c.event_time, c.method, c.currency, c.amount,
           c.user_id, c.update_seq,
           CASE WHEN c.amount IS NULL OR c.currency IS NULL THEN NULL
                WHEN c.currency = 'EUR' THEN 1.0 ELSE r.rate END AS rate_to_eur,
           CASE WHEN c.amount IS NULL OR c.currency IS NULL
                  OR c.currency = 'EUR' THEN NULL
                ELSE r.valid_from END AS rate_valid_from
    FROM captures c ASOF LEFT JOIN rates r
      ON c.currency = r.currency AND c.event_time >= r.valid_from
),
fx_rows AS (
    SELECT * EXCLUDE (user_id, update_seq),
           CAST(amount AS DOUBLE) * rate_to_eur AS amount_eur
    FROM captures_eur
)
"""

PAYMENT_STATUS_TABLE_SQL = VALID_UPDATES_CTE + "SELECT * FROM status_rows"

FX_AS_OF_JOIN_SQL = VALID_UPDATES_CTE + "SELECT * FROM fx_rows"

HOURLY_REVENUE_EUR_SQL = VALID_UPDATES_CTE + """
SELECT date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       method, count(*) AS n_captures, sum(amount_eur) AS revenue_eur,
       sum(amount_eur) / count(*) AS avg_eur
FROM fx_rows WHERE amount_eur IS NOT NULL GROUP BY ALL
"""

ROLLING_24H_REVENUE_SQL = VALID_UPDATES_CTE + """,
conv AS (SELECT * FROM fx_rows WHERE amount_eur IS NOT NULL),
starts AS (
    SELECT DISTINCT date_trunc('hour', event_time) - to_hours(i) AS ws
    FROM conv, range(24) t(i)
)
SELECT ws AS window_start, ws + INTERVAL 24 HOUR AS window_end,
       count(*) AS n_captures, sum(amount_eur) AS revenue_eur
FROM starts JOIN conv
  ON conv.event_time >= ws AND conv.event_time < ws + INTERVAL 24 HOUR
GROUP BY ws
"""

CHARGEBACK_RATE_BY_METHOD_SQL = VALID_UPDATES_CTE + """
SELECT CAST(date_trunc('week', event_time) AS DATE) AS week_start, method,
       count(DISTINCT payment_id) AS n_captured,
       count(DISTINCT CASE WHEN payment_id IN
             (SELECT payment_id FROM chargebacks) THEN payment_id END)
           AS n_charged_back,
       n_charged_back / n_captured AS rate
FROM captures GROUP BY ALL
"""

NET_REVENUE_DAILY_SQL = VALID_UPDATES_CTE + """,
cap_amount AS (
    SELECT payment_id, arg_max(amount, update_seq) AS a,
           arg_max(currency, update_seq) AS c
    FROM captures GROUP BY payment_id
),
parts AS (
    SELECT payment_id, event_time AS t, amount, currency, 'captured' AS kind
    FROM captures
    UNION ALL
    SELECT u.payment_id, u.event_time, coalesce(u.amount, ca.a),
           CASE WHEN u.amount IS NULL THEN ca.c ELSE u.currency END,
           'refunded'
    FROM valid_updates u LEFT JOIN cap_amount ca USING (payment_id)
    WHERE u.status = 'refunded'
    UNION ALL
    SELECT payment_id, reported_at, amount, upper(trim(currency)), 'charged_back'
    FROM chargebacks
),
conv AS (
    SELECT p.*,
           CASE WHEN p.amount IS NULL OR p.currency IS NULL THEN NULL
                WHEN p.currency = 'EUR' THEN 1.0 ELSE r.rate END AS rate
    FROM parts p ASOF LEFT JOIN rates r
      ON p.currency = r.currency AND p.t >= r.valid_from
),
e AS (SELECT *, CAST(amount AS DOUBLE) * rate AS eur FROM conv)
SELECT CAST(t AS DATE) AS day,
       coalesce(sum(eur) FILTER (WHERE kind = 'captured'), 0) AS captured_eur,
       coalesce(sum(eur) FILTER (WHERE kind = 'refunded'), 0) AS refunded_eur,
       coalesce(sum(eur) FILTER (WHERE kind = 'charged_back'), 0)
           AS charged_back_eur,
       captured_eur - refunded_eur - charged_back_eur AS net_eur,
       count(*) FILTER (WHERE eur IS NULL) AS n_unconverted
FROM e GROUP BY 1
"""

LATE_CHARGEBACK_ATTACH_SQL = VALID_UPDATES_CTE + """,
cb AS (
    SELECT payment_id, count(*) AS n, sum(amount) AS s, min(reported_at) AS f
    FROM chargebacks GROUP BY payment_id
)
SELECT s.payment_id, s.status, s.amount, s.currency,
       coalesce(cb.n, 0) AS n_chargebacks,
       CAST(coalesce(cb.s, 0) AS DECIMAL(18, 2)) AS disputed_amount,
       cb.f AS first_reported_at, coalesce(cb.n, 0) > 0 AS disputed
FROM status_rows s LEFT JOIN cb USING (payment_id)
"""

PAYMENT_STATE_VIOLATIONS_SQL = VALID_UPDATES_CTE + """,
steps AS (
    SELECT payment_id, update_seq, status,
           lag(status) OVER (PARTITION BY payment_id ORDER BY update_seq)
               AS prev
    FROM valid_updates
),
per AS (
    SELECT payment_id, list(status ORDER BY update_seq) AS statuses,
           min(update_seq) AS mn, max(update_seq) AS mx, count(*) AS n,
           bool_or(prev IS NOT NULL AND prev || '>' || status NOT IN (
               'created>authorized', 'created>failed', 'authorized>captured',
               'authorized>failed', 'captured>refunded')) AS bad
    FROM steps GROUP BY payment_id
),
p AS (
    SELECT payment_id,
           CASE WHEN mn <> 1 OR mx <> n THEN 'seq_gap'
                WHEN statuses[1] <> 'created' THEN 'bad_start'
                WHEN bad THEN 'bad_transition' END AS problem,
           statuses
    FROM per
)
SELECT * FROM p WHERE problem IS NOT NULL
"""

SPEND_ALERTS_SQL = VALID_UPDATES_CTE + """,
one AS (
    SELECT DISTINCT ON (payment_id) * FROM captures_eur
    WHERE user_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL
    ORDER BY payment_id, update_seq
),
conv AS (
    SELECT *, CAST(amount AS DOUBLE) * rate_to_eur AS amount_eur FROM one
    WHERE rate_to_eur IS NOT NULL
),
run AS (
    SELECT *, sum(amount_eur) OVER w AS total, row_number() OVER w AS k
    FROM conv
    WINDOW w AS (PARTITION BY user_id ORDER BY event_time, payment_id
                 ROWS UNBOUNDED PRECEDING)
)
SELECT DISTINCT ON (user_id) user_id, payment_id, event_time AS alert_time,
       total AS total_eur, k AS n_payments
FROM run WHERE total >= 1000 ORDER BY user_id, event_time, payment_id
"""

# Users: the change log with each lsn once, and SCD2 versions.
USERS_CTE = """
WITH changes AS (SELECT DISTINCT ON (lsn) * FROM profile_changes),
seq AS (
    SELECT user_id, CAST(NULL AS BIGINT) AS version_lsn,
           TIMESTAMPTZ '2026-03-01 00:00:00+00' AS valid_from, email,
           display_name, country, segment, marketing_opt_in, 's' AS op,
           -1 AS ord
    FROM app_users
    UNION ALL
    SELECT user_id, lsn, changed_at, email, display_name, country, segment,
           marketing_opt_in, op, lsn
    FROM changes
),
versions AS (
    SELECT user_id, version_lsn, valid_from,
           lead(valid_from) OVER (PARTITION BY user_id ORDER BY ord)
               AS valid_to,
           email, display_name, country, segment, marketing_opt_in, op
    FROM seq
)
"""

USER_PROFILE_MERGE_SQL = USERS_CTE + """,
last AS (SELECT DISTINCT ON (user_id) * FROM changes ORDER BY user_id, lsn DESC),
first_change AS (
    SELECT user_id, arg_min(changed_at, lsn) AS fc FROM changes GROUP BY 1
),
everyone AS (
    SELECT user_id FROM app_users UNION SELECT user_id FROM changes
)
SELECT a.user_id,
       CASE WHEN l.lsn IS NOT NULL THEN l.email ELSE u.email END AS email,
       CASE WHEN l.lsn IS NOT NULL THEN l.display_name ELSE u.display_name END
           AS display_name,
       CASE WHEN l.lsn IS NOT NULL THEN l.country ELSE u.country END
           AS country,
       CASE WHEN l.lsn IS NOT NULL THEN l.segment ELSE u.segment END
           AS segment,
       CASE WHEN l.lsn IS NOT NULL THEN l.marketing_opt_in
            ELSE u.marketing_opt_in END AS marketing_opt_in,
       CASE WHEN u.user_id IS NOT NULL THEN u.signup_at ELSE f.fc END
           AS signup_at,
       u.is_test, l.lsn AS last_lsn
FROM everyone a
LEFT JOIN app_users u ON u.user_id = a.user_id
LEFT JOIN last l ON l.user_id = a.user_id
LEFT JOIN first_change f ON f.user_id = a.user_id
WHERE l.lsn IS NULL OR l.op <> 'd'
"""

SCD2_USER_HISTORY_SQL = USERS_CTE + """
SELECT user_id, version_lsn, valid_from, valid_to, email, display_name,
       country, segment, marketing_opt_in, valid_to IS NULL AS is_current
FROM versions WHERE op <> 'd'
"""

# Statements over valid events and users: the event CTE first, then users.
_EV_USERS = VALID_EVENTS_CTE + """,
changes AS (SELECT DISTINCT ON (lsn) * FROM profile_changes),
seq AS (
    SELECT user_id, CAST(NULL AS BIGINT) AS version_lsn,
           TIMESTAMPTZ '2026-03-01 00:00:00+00' AS valid_from, segment,
           country, 's' AS op, -1 AS ord
    FROM app_users
    UNION ALL
    SELECT user_id, lsn, changed_at, segment, country, op, lsn FROM changes
),
versions AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY ord)
               AS valid_to
    FROM seq
)
"""

USERS_AS_OF_EVENT_SQL = _EV_USERS + """,
m AS (
    SELECT e.event_id, e.user_id, e.event_time, v.version_lsn, v.segment,
           v.country, v.user_id IS NOT NULL AS found,
           row_number() OVER (PARTITION BY e.event_id
                              ORDER BY v.version_lsn DESC NULLS LAST) AS rn
    FROM valid_events e LEFT JOIN versions v
      ON v.user_id = e.user_id AND v.op <> 'd'
     AND v.valid_from <= e.event_time
     AND (v.valid_to IS NULL OR e.event_time < v.valid_to)
    WHERE e.user_id IS NOT NULL
)
SELECT event_id, user_id, event_time, version_lsn, segment, country, found
FROM m WHERE rn = 1
"""

GDPR_USER_ERASURE_SQL = _EV_USERS + """,
erased AS (
    SELECT user_id FROM changes GROUP BY user_id
    HAVING arg_max(op, lsn) = 'd'
)
SELECT * FROM valid_events
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM erased)
"""

NEW_USER_ACTIVATION_SQL = _EV_USERS + """,
firsts AS (
    SELECT user_id, arg_min(op, lsn) AS op,
           arg_min(changed_at, lsn) AS created_at
    FROM changes GROUP BY user_id
)
SELECT n.user_id, n.created_at,
       min(e.event_time) FILTER (WHERE e.event_time >= n.created_at)
           AS first_event_time,
       min(e.event_time) FILTER (WHERE e.event_time >= n.created_at
                                   AND e.event_type = 'checkout_started')
           AS first_checkout_time,
       count(e.event_id) FILTER (WHERE e.event_time < n.created_at)
           AS n_events_before
FROM firsts n LEFT JOIN valid_events e ON e.user_id = n.user_id
WHERE n.op = 'c'
GROUP BY n.user_id, n.created_at
"""

ENRICH_EVENTS_WITH_USERS_SQL = VALID_EVENTS_CTE + """
SELECT e.event_id, e.event_time, e.event_type, e.user_id, u.segment,
       upper(trim(u.country)) AS country, u.is_test,
       u.user_id IS NOT NULL AS known_user
FROM valid_events e LEFT JOIN app_users u ON u.user_id = e.user_id
"""

ENRICH_EVENTS_WITH_PRODUCTS_SQL = VALID_EVENTS_CTE + """
SELECT e.event_id, e.event_time, e.event_type, e.product_id,
       trim(p.title) AS title, p.category, p.brand, p.list_price, p.active,
       e.price, e.currency
FROM valid_events e LEFT JOIN products p ON p.product_id = e.product_id
WHERE e.event_type IN ('product_view', 'add_to_cart', 'remove_from_cart')
"""

# Sessions: each device's events numbered into 30-minute-gap sessions.
_SESSIONS = VALID_EVENTS_CTE + """,
gaps AS (
    SELECT *,
           CASE WHEN lag(event_time) OVER w IS NULL
                  OR event_time - lag(event_time) OVER w
                     >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
    FROM valid_events WHERE anon_id IS NOT NULL
    WINDOW w AS (PARTITION BY anon_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY anon_id ORDER BY event_time, event_id
                            ROWS UNBOUNDED PRECEDING) AS sn
    FROM gaps
),
sess AS (
    SELECT anon_id, sn, min(event_time) AS session_start,
           max(event_time) + INTERVAL 30 MINUTE AS session_end,
           count(*) AS n_events,
           count(*) FILTER (WHERE event_type = 'product_view')
               AS n_product_views,
           max(user_id) AS user_id,
           bool_or(event_type = 'checkout_started') AS has_checkout
    FROM numbered GROUP BY anon_id, sn
),
labeled AS (
    SELECT n.*, s.session_start FROM numbered n JOIN sess s USING (anon_id, sn)
)
"""

USER_SESSIONS_SQL = _SESSIONS + "SELECT * EXCLUDE (sn) FROM sess"

SESSION_METRICS_DAILY_SQL = _SESSIONS + """
SELECT CAST(session_start AS DATE) AS day, count(*) AS n_sessions,
       avg(n_events) AS avg_events,
       avg(CASE WHEN n_events = 1 THEN 1.0 ELSE 0.0 END) AS bounce_rate,
       avg(CASE WHEN has_checkout THEN 1.0 ELSE 0.0 END) AS checkout_rate,
       quantile_disc(epoch(session_end - INTERVAL 30 MINUTE - session_start),
                     0.5) AS median_duration_seconds
FROM sess GROUP BY 1
"""

CART_ABANDONMENT_SQL = _SESSIONS + """,
abandoned AS (
    SELECT anon_id, sn FROM labeled GROUP BY anon_id, sn
    HAVING bool_or(event_type = 'add_to_cart')
       AND NOT bool_or(event_type = 'checkout_started')
)
SELECT anon_id, session_start, coalesce(currency, 'unknown') AS currency,
       CAST(sum(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE -1 END
                * coalesce(price, 0) * coalesce(qty, 1)) AS DECIMAL(18, 2))
           AS cart_value,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS n_adds
FROM labeled JOIN abandoned USING (anon_id, sn)
WHERE event_type IN ('add_to_cart', 'remove_from_cart')
GROUP BY ALL
"""

PRODUCT_COVIEW_PAIRS_SQL = _SESSIONS + """,
v AS (
    SELECT DISTINCT anon_id, sn, product_id FROM labeled
    WHERE event_type = 'product_view' AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) AS n_sessions
FROM v a JOIN v b
  ON a.anon_id = b.anon_id AND a.sn = b.sn AND a.product_id < b.product_id
GROUP BY ALL HAVING count(*) >= 2
"""

# Checkout/payment pairing, over valid events and valid updates.
_PAIRS = VALID_EVENTS_CTE + "," + VALID_UPDATES_CTE.replace(
    "WITH ", "", 1) + """,
chk AS (
    SELECT event_id, user_id, event_time AS checkout_time, amount, currency
    FROM valid_events WHERE event_type = 'checkout_started'
),
created AS (
    SELECT payment_id, user_id, event_time AS payment_time, method,
           amount AS p_amount, currency AS p_currency, checkout_event_id
    FROM valid_updates WHERE status = 'created'
),
pairs AS (
    SELECT c.*, p.payment_id, p.payment_time
    FROM chk c JOIN created p
      ON c.user_id = p.user_id AND p.payment_time >= c.checkout_time
     AND p.payment_time <= c.checkout_time + INTERVAL 30 MINUTE
)
"""

CHECKOUT_PAYMENT_MATCH_SQL = _PAIRS + """
SELECT p.event_id, p.payment_id, p.user_id, p.checkout_time, p.payment_time,
       (epoch_us(p.payment_time) - epoch_us(p.checkout_time)) // 1000000
           AS delay_seconds,
       p.amount, p.currency, upper(trim(u.country)) AS country, u.segment
FROM pairs p LEFT JOIN app_users u ON u.user_id = p.user_id
"""

ABANDONED_CHECKOUTS_SQL = _PAIRS + """,
firsts AS (
    SELECT DISTINCT ON (event_id) event_id, payment_id, payment_time
    FROM pairs ORDER BY event_id, payment_time, payment_id
)
SELECT c.event_id, c.user_id, c.checkout_time, f.payment_id, f.payment_time,
       f.payment_id IS NULL AS abandoned
FROM chk c LEFT JOIN firsts f USING (event_id)
"""

ORPHAN_PAYMENTS_SQL = _PAIRS + """
SELECT payment_id, user_id, payment_time, method, p_amount AS amount,
       p_currency AS currency, checkout_event_id IS NOT NULL AS has_checkout_ref
FROM created WHERE payment_id NOT IN (SELECT payment_id FROM pairs)
"""

CHECKOUT_REF_CHECK_SQL = _PAIRS + """
SELECT s.payment_id, s.checkout_event_id,
       CASE WHEN e.event_id IS NULL THEN 'missing'
            WHEN e.event_type <> 'checkout_started' THEN 'wrong_type'
            WHEN s.user_id IS NULL OR e.user_id IS NULL
              OR s.user_id <> e.user_id THEN 'user_mismatch'
            ELSE 'ok' END AS ref_status,
       e.event_time
FROM status_rows s LEFT JOIN valid_events e ON e.event_id = s.checkout_event_id
WHERE s.checkout_event_id IS NOT NULL
"""

PAYMENT_LATENCY_STATS_SQL = _PAIRS + """,
lat AS (
    SELECT CAST(p.checkout_time AS DATE) AS day, c.method,
           (epoch_us(c.event_time) - epoch_us(p.checkout_time)) / 1e6
               AS latency
    FROM pairs p JOIN captures c USING (payment_id)
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY day, method ORDER BY latency)
               AS rn,
           count(*) OVER (PARTITION BY day, method) AS n
    FROM lat
)
SELECT day, method, any_value(n) AS n,
       max(latency) FILTER (WHERE rn = (50 * n + 99) // 100) AS p50,
       max(latency) FILTER (WHERE rn = (90 * n + 99) // 100) AS p90,
       max(latency) FILTER (WHERE rn = (99 * n + 99) // 100) AS p99,
       max(latency) AS max
FROM r GROUP BY day, method
"""

CART_TO_CHECKOUT_SQL = VALID_EVENTS_CTE + """,
carts AS (
    SELECT event_id, anon_id, product_id, event_time FROM valid_events
    WHERE event_type = 'add_to_cart' AND anon_id IS NOT NULL
),
cks AS (
    SELECT event_id, anon_id, event_time FROM valid_events
    WHERE event_type = 'checkout_started' AND anon_id IS NOT NULL
)
SELECT c.event_id AS cart_event_id, k.event_id AS checkout_event_id,
       c.anon_id, c.product_id, c.event_time AS cart_time,
       k.event_time AS checkout_time,
       (epoch_us(k.event_time) - epoch_us(c.event_time)) // 1000000
           AS seconds_between
FROM carts c JOIN cks k
  ON c.anon_id = k.anon_id AND k.event_time >= c.event_time
 AND k.event_time <= c.event_time + INTERVAL 60 MINUTE
"""

CONVERSION_FUNNEL_DAILY_SQL = _PAIRS + """,
gaps AS (
    SELECT *,
           CASE WHEN lag(event_time) OVER w IS NULL
                  OR event_time - lag(event_time) OVER w
                     >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
    FROM valid_events WHERE anon_id IS NOT NULL
    WINDOW w AS (PARTITION BY anon_id ORDER BY event_time, event_id)
),
numbered AS (
    SELECT *, sum(st) OVER (PARTITION BY anon_id ORDER BY event_time, event_id
                            ROWS UNBOUNDED PRECEDING) AS sn
    FROM gaps
),
per AS (
    SELECT anon_id, sn, min(event_time) AS ss,
           bool_or(event_type = 'product_view') AS v,
           bool_or(event_type = 'add_to_cart') AS c,
           bool_or(event_type = 'checkout_started') AS k,
           bool_or(event_type = 'checkout_started'
                   AND event_id IN (SELECT event_id FROM pairs)) AS p
    FROM numbered GROUP BY anon_id, sn
)
SELECT CAST(ss AS DATE) AS day, count(*) AS n_sessions,
       count(*) FILTER (WHERE v) AS n_viewed,
       count(*) FILTER (WHERE c) AS n_carted,
       count(*) FILTER (WHERE k) AS n_checkout,
       count(*) FILTER (WHERE p) AS n_paid
FROM per GROUP BY 1
"""

DAILY_ROLLUP_FROM_HOURLY_SQL = VALID_EVENTS_CTE + """
SELECT date_trunc('day', event_time) AS window_start,
       date_trunc('day', event_time) + INTERVAL 1 DAY AS window_end,
       event_type, count(*) AS n_events
FROM valid_events GROUP BY ALL
"""

DAILY_TOP_PRODUCTS_SQL = VALID_EVENTS_CTE + """,
c AS (
    SELECT CAST(event_time AS DATE) AS day, product_id, count(*) AS n
    FROM valid_events
    WHERE event_type = 'product_view' AND product_id IS NOT NULL
    GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, product_id)
               AS rk
    FROM c
)
SELECT r.day, CAST(r.rk AS INTEGER) AS rank, r.product_id, r.n AS n_views,
       p.title
FROM r LEFT JOIN products p ON p.product_id = r.product_id WHERE r.rk <= 10
"""

TRENDING_PRODUCTS_SQL = VALID_EVENTS_CTE + """,
a AS (
    SELECT event_time, product_id, coalesce(qty, 1) AS q FROM valid_events
    WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL
),
w AS (
    SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, event_time)
                    - to_minutes(15 * i) AS ws
    FROM a, range(4) t(i)
),
u AS (
    SELECT ws, product_id, sum(q) AS units FROM w JOIN a
      ON a.event_time >= ws AND a.event_time < ws + INTERVAL 60 MINUTE
    GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY ws
                                 ORDER BY units DESC, product_id) AS rk
    FROM u
)
SELECT ws AS window_start, ws + INTERVAL 60 MINUTE AS window_end,
       CAST(rk AS INTEGER) AS rank, product_id, CAST(units AS BIGINT) AS units
FROM r WHERE rk <= 5
"""

CATEGORY_HOURLY_VIEWS_SQL = VALID_EVENTS_CTE + """
SELECT date_trunc('hour', e.event_time) AS hour,
       coalesce(p.category, 'unknown') AS category, count(*) AS n_views,
       count(DISTINCT e.product_id) AS n_products,
       count(DISTINCT e.anon_id) AS n_devices
FROM valid_events e LEFT JOIN products p ON p.product_id = e.product_id
WHERE e.event_type = 'product_view' GROUP BY ALL
"""

SLIDING_ERROR_RATE_SQL = VALID_EVENTS_CTE + """,
m AS (
    SELECT date_trunc('minute', event_time) AS mt,
           coalesce(os, 'unknown') AS os, event_type
    FROM valid_events
),
w AS (SELECT DISTINCT mt - to_minutes(i) AS ws, os FROM m, range(10) t(i))
SELECT w.ws AS window_start, w.ws + INTERVAL 10 MINUTE AS window_end, w.os,
       count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'app_error') AS n_errors,
       n_errors / n_events AS error_rate
FROM w JOIN m ON m.os = w.os AND m.mt >= w.ws
             AND m.mt < w.ws + INTERVAL 10 MINUTE
GROUP BY ALL
"""

USER_DAILY_ACTIVITY_UPSERT_SQL = VALID_EVENTS_CTE + """
SELECT user_id, CAST(event_time AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE event_type = 'product_view') AS n_product_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS n_cart_adds,
       count(*) FILTER (WHERE event_type = 'checkout_started') AS n_checkouts,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM valid_events WHERE user_id IS NOT NULL GROUP BY ALL
"""

DEDUPLICATE_EVENTS_SQL = VALID_EVENTS_CTE + """
SELECT DISTINCT ON (j ->> '$.event_id') j ->> '$.event_id' AS event_id,
       event_time, "partition", "offset", "timestamp" AS record_time, value
FROM checked
WHERE is_obj AND k_event_id = 'VARCHAR' AND event_time IS NOT NULL
ORDER BY j ->> '$.event_id', "timestamp", "partition", "offset"
"""

DEVICE_FIELDS_SQL = VALID_EVENTS_CTE + """
SELECT DISTINCT ON (j ->> '$.event_id') j ->> '$.event_id' AS event_id,
       CASE WHEN json_type(j, '$.device.os') = 'VARCHAR'
            THEN j ->> '$.device.os' END AS os,
       CASE WHEN json_type(j, '$.device.app_version') = 'VARCHAR'
            THEN j ->> '$.device.app_version' END AS app_version,
       CASE WHEN json_type(j, '$.device.ua') = 'VARCHAR'
            THEN j ->> '$.device.ua' END AS ua,
       json_type(j, '$.note') IS NOT NULL AS has_note
FROM checked
WHERE is_obj AND k_event_id = 'VARCHAR'
ORDER BY j ->> '$.event_id', "timestamp", "partition", "offset"
"""

DUPLICATE_DELIVERY_REPORT_SQL = VALID_EVENTS_CTE + """,
po AS (
    SELECT j ->> '$.event_id' AS eid, "partition", "offset", count(*) AS c,
           min("timestamp") AS t
    FROM checked WHERE is_obj AND k_event_id = 'VARCHAR' GROUP BY ALL
),
ev AS (
    SELECT eid, count(*) AS npo, sum(c) AS nrows, min(t) AS t
    FROM po GROUP BY eid
)
SELECT CAST(t AS DATE) AS day, count(*) AS n_events,
       CAST(sum(nrows) AS BIGINT) AS n_rows,
       CAST(sum(nrows - npo) AS BIGINT) AS n_replays,
       CAST(sum(npo - 1) AS BIGINT) AS n_resends,
       count(*) FILTER (WHERE npo > 1) AS n_events_resent
FROM ev GROUP BY 1
"""

OUT_OF_ORDER_RATE_SQL = VALID_EVENTS_CTE + """,
v AS (
    SELECT DISTINCT ON ("partition", "offset") "partition", "offset",
           event_time
    FROM checked WHERE reason IS NULL
),
l AS (
    SELECT *, lag(event_time) OVER (PARTITION BY "partition" ORDER BY "offset")
               AS pe
    FROM v
)
SELECT "partition", count(*) AS n_messages,
       count(*) FILTER (WHERE event_time < pe) AS n_out_of_order,
       max(epoch(pe - event_time)) FILTER (WHERE event_time < pe)
           AS max_backstep_seconds
FROM l GROUP BY 1
"""

EVENT_TIME_SKEW_REPORT_SQL = VALID_EVENTS_CTE + """
SELECT coalesce(os, 'unknown') AS os,
       coalesce(app_version, 'unknown') AS app_version, count(*) AS n_events,
       count(*) FILTER (WHERE event_time > record_time) AS n_skewed,
       max(epoch(event_time - record_time))
           FILTER (WHERE event_time > record_time) AS max_skew_seconds
FROM valid_events GROUP BY ALL
"""

EVENT_LAG_DISTRIBUTION_SQL = VALID_EVENTS_CTE + """,
l AS (
    SELECT *, (epoch_us(record_time) - epoch_us(event_time)) / 1e6 AS lag
    FROM valid_events
)
SELECT date_trunc('hour', event_time) AS hour,
       coalesce(os, 'unknown') AS os,
       CASE WHEN lag < 0 THEN 'negative' WHEN lag < 1 THEN 'lt_1s'
            WHEN lag < 60 THEN '1s_1m' WHEN lag < 3600 THEN '1m_1h'
            WHEN lag < 21600 THEN '1h_6h' ELSE '6h_plus' END AS bucket,
       count(*) AS n_events, max(lag) AS max_lag_seconds
FROM l GROUP BY ALL
"""

LATE_EVENT_DROPS_SQL = VALID_EVENTS_CTE + """,
o AS (
    SELECT *, max(event_time) OVER (
               ORDER BY record_time, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 10 MINUTE AS wm
    FROM valid_events
)
SELECT event_id, event_time, record_time, wm AS watermark,
       (epoch_us(wm) - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM o WHERE event_time < wm
"""

HEADER_PRODUCER_STATS_SQL = VALID_EVENTS_CTE + """,
d AS (SELECT DISTINCT ON ("partition", "offset") * FROM checked)
SELECT date_trunc('hour', "timestamp") AS hour,
       coalesce(decode(list_filter(headers, lambda h: h.key = 'producer')[1].value),
                'unknown') AS producer,
       count(*) AS n_messages,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_invalid,
       CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS total_bytes
FROM d GROUP BY ALL
"""

TOP_KEYS_HOURLY_SQL = """
WITH c AS (
    SELECT date_trunc('hour', "timestamp") AS hour, key, count(*) AS n
    FROM app_records GROUP BY ALL
),
t AS (SELECT hour, sum(n) AS tot FROM c GROUP BY hour),
r AS (
    SELECT *, row_number() OVER (PARTITION BY hour
                                 ORDER BY n DESC, key ASC NULLS FIRST) AS rk
    FROM c
)
SELECT r.hour, CAST(rk AS INTEGER) AS rank, decode(key) AS message_key,
       n AS n_messages, n / tot AS share
FROM r JOIN t USING (hour) WHERE rk <= 10
"""

HEAVY_HITTER_KEYS_APPROX_SQL = """
WITH c AS (
    SELECT CAST("timestamp" AS DATE) AS day, key, count(*) AS n
    FROM app_records WHERE key IS NOT NULL GROUP BY ALL
),
t AS (SELECT day, sum(n) AS tot FROM c GROUP BY day)
SELECT day, decode(key) AS message_key, n AS est_messages
FROM c JOIN t USING (day) WHERE n >= 0.01 * tot
"""

EVENT_VOLUME_ANOMALIES_SQL = VALID_EVENTS_CTE + """,
hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-01 00:00:00+00',
                                  TIMESTAMPTZ '2026-03-14 23:00:00+00',
                                  INTERVAL 1 HOUR)) AS ws
),
types AS (
    SELECT unnest(['page_view', 'product_view', 'search', 'add_to_cart',
                   'remove_from_cart', 'checkout_started', 'login', 'logout',
                   'app_error']) AS event_type
),
c AS (
    SELECT date_trunc('hour', event_time) AS ws, event_type, count(*) AS n
    FROM valid_events
    WHERE event_time >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
      AND event_time < TIMESTAMPTZ '2026-03-15 00:00:00+00'
    GROUP BY ALL
),
g AS (
    SELECT h.ws, t.event_type, coalesce(c.n, 0) AS n
    FROM hours h CROSS JOIN types t
    LEFT JOIN c ON c.ws = h.ws AND c.event_type = t.event_type
),
s AS (
    SELECT g.ws, g.event_type, any_value(g.n) AS n, avg(p.n) AS mean,
           stddev_pop(p.n) AS std
    FROM g JOIN g p
      ON p.event_type = g.event_type AND p.ws < g.ws
     AND p.ws >= g.ws - INTERVAL 7 DAY AND hour(p.ws) = hour(g.ws)
    WHERE g.ws >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
    GROUP BY g.ws, g.event_type
)
SELECT ws AS window_start, event_type, n AS n_events, mean, std,
       (n - mean) / std AS z
FROM s WHERE std > 0 AND abs(n - mean) > 3 * std
"""

ERROR_SPIKE_ALERTS_SQL = VALID_EVENTS_CTE + """,
e AS (
    SELECT CAST(floor(epoch(event_time) / 300) AS BIGINT) AS w,
           coalesce(error_code, 'unknown') AS code
    FROM valid_events WHERE event_type = 'app_error'
),
c AS (SELECT w, code, count(*) AS n FROM e GROUP BY ALL),
b AS (
    SELECT c.w, c.code, c.n,
           coalesce((SELECT sum(c2.n) FROM c c2 WHERE c2.code = c.code
                     AND c2.w BETWEEN c.w - 12 AND c.w - 1), 0) / 12.0
               AS baseline
    FROM c
)
SELECT to_timestamp(w * 300) AS window_start, code AS error_code,
       n AS n_errors, baseline
FROM b WHERE n >= 10 AND n >= 3 * baseline
"""

PAYLOAD_FIELD_PROFILE_SQL = VALID_EVENTS_CTE + """,
d AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM checked WHERE is_obj
),
per_day AS (
    SELECT CAST("timestamp" AS DATE) AS day, count(*) AS n_messages
    FROM d GROUP BY 1
),
f AS (
    SELECT CAST("timestamp" AS DATE) AS day, unnest(json_keys(j)) AS field, j
    FROM d
),
field_kinds AS (
    SELECT day, field,
           json_type(json_extract(j, '$."' || field || '"')) AS kind
    FROM f
)
SELECT fk.day, fk.field, any_value(per_day.n_messages) AS n_messages,
       count(*) FILTER (WHERE kind <> 'NULL') AS n_present,
       count(*) FILTER (WHERE kind = 'NULL') AS n_null,
       fk.field IN ('event_id', 'event_type', 'ts', 'user_id', 'anon_id',
                   'session_id', 'page', 'device', 'product_id', 'qty',
                   'price', 'amount', 'currency', 'query', 'error_code')
           AS documented
FROM field_kinds fk JOIN per_day USING (day) GROUP BY fk.day, fk.field
"""

TOPIC_DECODE_SQL = VALID_EVENTS_CTE + """,
hk AS (
    SELECT *,
           list_filter(headers, lambda x, i: x.key IS NOT NULL AND NOT
               list_contains(list_transform(headers[i + 1:], lambda y: y.key),
                             x.key)) AS kept
    FROM checked
)
SELECT c."partition", c."offset", c."timestamp" AS record_time,
       decode(c.key) AS message_key, c.is_obj AS parsed,
       CASE WHEN k_event_id = 'VARCHAR' THEN j ->> '$.event_id' END AS event_id,
       CASE WHEN k_event_type = 'VARCHAR' THEN j ->> '$.event_type' END
           AS event_type,
       c.event_time,
       CASE WHEN k_user_id IN ('UBIGINT', 'BIGINT')
            THEN CAST(j ->> '$.user_id' AS BIGINT) END AS user_id,
       CASE WHEN k_anon_id = 'VARCHAR' THEN j ->> '$.anon_id' END AS anon_id,
       CASE WHEN k_session_id = 'VARCHAR' THEN j ->> '$.session_id' END
           AS session_id,
       CASE WHEN k_product_id IN ('UBIGINT', 'BIGINT')
            THEN CAST(j ->> '$.product_id' AS BIGINT) END AS product_id,
       CASE WHEN k_qty IN ('UBIGINT', 'BIGINT')
            THEN CAST(j ->> '$.qty' AS INTEGER) END AS qty,
       CASE WHEN k_price IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(j ->> '$.price' AS DECIMAL(12, 2)) END AS price,
       CASE WHEN k_amount IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN CAST(j ->> '$.amount' AS DECIMAL(12, 2)) END AS amount,
       CASE WHEN k_currency = 'VARCHAR' THEN j ->> '$.currency' END
           AS currency,
       CASE WHEN k_query = 'VARCHAR' THEN j ->> '$.query' END AS query,
       CASE WHEN k_page = 'VARCHAR' THEN j ->> '$.page' END AS page,
       CASE WHEN k_error_code = 'VARCHAR' THEN j ->> '$.error_code' END
           AS error_code,
       CASE WHEN k_device = 'OBJECT'
             AND json_type(j, '$.device.os') = 'VARCHAR'
            THEN j ->> '$.device.os' END AS os,
       CASE WHEN k_device = 'OBJECT'
             AND json_type(j, '$.device.app_version') = 'VARCHAR'
            THEN j ->> '$.device.app_version' END AS app_version,
       CASE WHEN c.headers IS NOT NULL THEN map_from_entries(
           list_transform(c.kept, lambda x: {'key': x.key,
                                             'value': decode(x.value)}))
       END AS headers
FROM hk c
"""

# Statements over the shared events table (ts read as UTC) and customer.
_EV = """
WITH ev AS (
    SELECT event_id, CAST(ts AS TIMESTAMPTZ) AS ts, user_id, event_type,
           value, props
    FROM events
)
"""

FILE_STREAM_SQL = _EV + "SELECT * FROM ev"

FILE_SINK_SQL = "SELECT * FROM events"

UPSERT_SINK_SQL = """
SELECT DISTINCT ON (user_id) * FROM events
ORDER BY user_id, ts DESC, event_id DESC
"""

FILTER_PROJECT_SQL = _EV + """
SELECT event_id, ts, user_id, value FROM ev
WHERE event_type = 'purchase' AND value >= 100
"""

JSON_FIELDS_SQL = _EV + """
SELECT *, TRY_CAST(props ->> '$.k' AS INTEGER) AS k FROM ev
"""

ENRICH_SQL = _EV + """
SELECT e.user_id, e.event_id, e.ts, e.event_type, e.value, e.props,
       c.c_mktsegment
FROM ev e LEFT JOIN customer c ON c.c_custkey = e.user_id
"""

_CLICKS = _EV + """,
clicks AS (
    SELECT event_id AS click_id, user_id, ts AS click_ts FROM ev
    WHERE event_type = 'click'
),
buys AS (
    SELECT event_id AS purchase_id, user_id, ts AS purchase_ts,
           value AS purchase_value
    FROM ev WHERE event_type = 'purchase'
)
"""

INTERVAL_JOIN_SQL = _CLICKS + """
SELECT c.click_id, c.user_id, c.click_ts, b.purchase_id, b.purchase_ts,
       b.purchase_value
FROM clicks c JOIN buys b
  ON b.user_id = c.user_id AND b.purchase_ts >= c.click_ts
 AND b.purchase_ts <= c.click_ts + INTERVAL 1 HOUR
"""

INTERVAL_LEFT_JOIN_SQL = INTERVAL_JOIN_SQL.replace(
    "FROM clicks c JOIN buys b", "FROM clicks c LEFT JOIN buys b")

RUNNING_TOTALS_SQL = _EV + """
SELECT user_id, count(*) AS n_events,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM ev GROUP BY user_id
"""

TUMBLING_SQL = _EV + """
SELECT date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS n_events,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM ev WHERE ts IS NOT NULL GROUP BY ALL
"""

SLIDING_SQL = _EV + """,
starts AS (
    SELECT DISTINCT time_bucket(INTERVAL 30 MINUTE, ts) - to_minutes(30 * i)
                    AS ws
    FROM ev, range(2) t(i)
)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, event_type,
       count(*) AS n_events,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM starts JOIN ev ON ev.ts >= ws AND ev.ts < ws + INTERVAL 1 HOUR
GROUP BY ALL
"""

SESSIONS_SQL = _EV + """,
g AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                     OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS st
    FROM ev WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
),
n AS (
    SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, event_id
                            ROWS UNBOUNDED PRECEDING) AS sn
    FROM g
)
SELECT min(ts) AS window_start, max(ts) + INTERVAL 30 MINUTE AS window_end,
       user_id, count(*) AS n_events,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM n GROUP BY user_id, sn
"""

WINDOW_ROLLUP_SQL = _EV + """
SELECT date_trunc('day', ts) AS window_start,
       date_trunc('day', ts) + INTERVAL 1 DAY AS window_end, event_type,
       count(*) AS n_events,
       CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
FROM ev WHERE ts IS NOT NULL GROUP BY ALL
"""

WINDOW_DISTINCT_SQL = _EV + """
SELECT date_trunc('day', ts) AS window_start,
       date_trunc('day', ts) + INTERVAL 1 DAY AS window_end,
       count(DISTINCT user_id) AS n_distinct
FROM ev WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""

WINDOW_TOP_K_SQL = _EV + """,
d AS (
    SELECT date_trunc('day', ts) AS window_start,
           date_trunc('day', ts) + INTERVAL 1 DAY AS window_end, user_id,
           CAST(sum(CAST(value AS DECIMAL(18, 2))) AS DOUBLE) AS total_value
    FROM ev WHERE ts IS NOT NULL GROUP BY ALL
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY window_start
                                 ORDER BY total_value DESC, user_id) AS rank
    FROM d
)
SELECT window_start, window_end, user_id, total_value,
       CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 3
"""

KEYED_PROCESS_SQL = _EV + """,
run AS (
    SELECT user_id, event_id, ts, value,
           sum(CAST(round(value * 100) AS BIGINT)) OVER (
               PARTITION BY user_id ORDER BY ts, event_id
               ROWS UNBOUNDED PRECEDING) AS total_cents
    FROM ev WHERE event_type = 'purchase'
)
SELECT DISTINCT ON (user_id) * FROM run WHERE total_cents >= 50000
ORDER BY user_id, ts, event_id
"""

RETENTION_COHORTS_SQL = VALID_EVENTS_CTE + """
, active AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day
             FROM valid_events WHERE user_id IS NOT NULL),
first AS (SELECT user_id, min(day) AS cohort_day FROM active GROUP BY 1),
sizes AS (SELECT cohort_day, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT cohort_day, CAST(day - cohort_day AS INT) AS day_number, cohort_size,
       count(*) AS n_active, count(*) / cohort_size AS retention
FROM active JOIN first USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY 1, 2, 3
"""

PAYMENT_QUARANTINE_SQL = """
WITH landed AS (
  SELECT *, lower(trim(status)) AS s,
         row_number() OVER (PARTITION BY payment_id, update_seq
                            ORDER BY received_at, source_file) AS copy
  FROM payment_updates),
judged AS (
  SELECT *, CASE
    WHEN s NOT IN ('created', 'authorized', 'captured', 'failed', 'refunded')
      THEN 'bad_status'
    WHEN update_seq < 1 THEN 'bad_update_seq'
    WHEN event_time IS NULL THEN 'missing_event_time'
    WHEN amount IS NULL AND s <> 'failed' THEN 'missing_amount' END AS reason
  FROM landed WHERE copy = 1)
SELECT payment_id, update_seq, status, user_id, checkout_event_id, amount,
       currency, method, failure_reason, event_time, received_at, source_file,
       reason
FROM judged WHERE reason IS NOT NULL
"""

REVENUE_RESTATEMENT_DAILY_SQL = VALID_UPDATES_CTE + """,
caps AS (
    SELECT payment_id, update_seq, CAST(event_time AS DATE) AS day, event_time,
           received_at < CAST(event_time AS DATE) + INTERVAL 1 DAY AS on_time,
           amount, currency
    FROM captures
),
known AS (
    SELECT c.payment_id, c.update_seq,
           arg_max(f.rate_to_eur, (f.valid_from, f.published_at)) AS rate
    FROM caps c JOIN fx_rates f
      ON f.currency = c.currency AND f.valid_from <= c.event_time
     AND f.published_at < c.day + INTERVAL 1 DAY
    GROUP BY ALL
)
SELECT c.day, count(*) FILTER (WHERE on_time) AS n_on_time,
       count(*) FILTER (WHERE NOT on_time) AS n_late,
       coalesce(sum(CAST(c.amount AS DOUBLE) * CASE WHEN c.currency = 'EUR' THEN 1.0
                    ELSE k.rate END) FILTER (WHERE on_time), 0) AS reported_eur,
       coalesce(sum(CAST(c.amount AS DOUBLE) * e.rate_to_eur)
                FILTER (WHERE NOT on_time), 0) AS late_eur,
       coalesce(sum(CAST(c.amount AS DOUBLE) * e.rate_to_eur), 0) AS final_eur
FROM caps c LEFT JOIN known k USING (payment_id, update_seq)
JOIN captures_eur e USING (payment_id, update_seq)
GROUP BY c.day
"""

CHECKOUT_RISK_FEATURES_SQL = VALID_EVENTS_CTE + "," + VALID_UPDATES_CTE.replace(
    "WITH ", "", 1) + """,
chk AS (
    SELECT event_id, event_time AS t, anon_id, user_id
    FROM valid_events WHERE event_type = 'checkout_started'
)
SELECT event_id, t AS event_time, anon_id, user_id,
    CASE WHEN anon_id IS NOT NULL THEN (
        SELECT count(*) FROM valid_events e WHERE e.anon_id = chk.anon_id
        AND e.event_time >= t - INTERVAL 1 HOUR AND e.event_time < t) END AS device_events_1h,
    CASE WHEN anon_id IS NOT NULL THEN (
        SELECT count(DISTINCT e.user_id) FROM valid_events e WHERE e.anon_id = chk.anon_id
        AND e.event_time >= t - INTERVAL 7 DAY AND e.event_time < t) END AS device_users_7d,
    CASE WHEN user_id IS NOT NULL THEN (
        SELECT count(*) FROM chk c WHERE c.user_id = chk.user_id
        AND c.t >= chk.t - INTERVAL 24 HOUR AND c.t < chk.t) END AS user_checkouts_24h,
    CASE WHEN user_id IS NOT NULL THEN (
        SELECT count(*) FROM valid_updates u WHERE u.user_id = chk.user_id
        AND u.status = 'failed' AND u.event_time >= t - INTERVAL 24 HOUR
        AND u.event_time < t) END AS user_failed_24h,
    CASE WHEN user_id IS NOT NULL THEN (
        SELECT coalesce(sum(CAST(c.amount AS DOUBLE) * c.rate_to_eur), 0) FROM captures_eur c
        WHERE c.user_id = chk.user_id AND c.event_time >= t - INTERVAL 7 DAY
        AND c.event_time < t) END AS user_captured_eur_7d
FROM chk
"""

STALLED_PAYMENT_ALERTS_SQL = VALID_UPDATES_CTE + """,
waits AS (
    SELECT payment_id, min(received_at) AS waiting_since,
           min(received_at) + INTERVAL 30 MINUTE AS alert_time
    FROM valid_updates WHERE status = 'created' GROUP BY payment_id
),
outcomes AS (
    SELECT DISTINCT ON (payment_id) payment_id, status AS outcome,
           received_at AS resolved_at
    FROM valid_updates WHERE status IN ('captured', 'failed', 'refunded')
    ORDER BY payment_id, received_at, update_seq DESC
)
SELECT w.payment_id, w.waiting_since, w.alert_time,
       (SELECT arg_max(u.status, u.update_seq) FROM valid_updates u
        WHERE u.payment_id = w.payment_id AND u.received_at <= w.alert_time)
           AS last_status,
       o.outcome, o.resolved_at
FROM waits w LEFT JOIN outcomes o USING (payment_id)
WHERE o.resolved_at IS NULL OR o.resolved_at > w.alert_time
"""

QUARANTINE_REPAIR_REPLAY_SQL = VALID_EVENTS_CTE + """,
rejected AS (
    SELECT *, coalesce(event_time,
        CASE WHEN regexp_full_match(ts_text, '\\d{2}/\\d{2}/\\d{4} \\d{2}:\\d{2}:\\d{2}')
             THEN CAST(try_strptime(ts_text || ' +00', '%d/%m/%Y %H:%M:%S %z') AS TIMESTAMPTZ) END) AS moment
    FROM checked WHERE reason IN ('bad_type', 'bad_time')
),
recovered AS (
    SELECT DISTINCT ON (j ->> '$.event_id')
        j ->> '$.event_id' AS event_id, lower(trim(j ->> '$.event_type')) AS event_type,
        moment AS event_time,
        CASE WHEN k_user_id IN ('UBIGINT', 'BIGINT')
             THEN try_cast(j ->> '$.user_id' AS BIGINT) END AS user_id,
        CASE WHEN k_anon_id = 'VARCHAR' THEN j ->> '$.anon_id' END AS anon_id,
        CASE WHEN k_session_id = 'VARCHAR' THEN j ->> '$.session_id' END AS session_id,
        CASE WHEN k_product_id IN ('UBIGINT', 'BIGINT')
             THEN try_cast(j ->> '$.product_id' AS BIGINT) END AS product_id,
        CASE WHEN k_qty IN ('UBIGINT', 'BIGINT')
             THEN try_cast(j ->> '$.qty' AS INTEGER) END AS qty,
        CASE WHEN k_price IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN try_cast(j ->> '$.price' AS DECIMAL(12, 2)) END AS price,
        CASE WHEN k_amount IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN try_cast(j ->> '$.amount' AS DECIMAL(12, 2)) END AS amount,
        CASE WHEN k_currency = 'VARCHAR' THEN j ->> '$.currency' END AS currency,
        CASE WHEN k_query = 'VARCHAR' THEN j ->> '$.query' END AS query,
        CASE WHEN k_page = 'VARCHAR' THEN j ->> '$.page' END AS page,
        CASE WHEN k_error_code = 'VARCHAR' THEN j ->> '$.error_code' END AS error_code,
        CASE WHEN json_type(j, '$.device.os') = 'VARCHAR' THEN j ->> '$.device.os' END AS os,
        CASE WHEN json_type(j, '$.device.app_version') = 'VARCHAR'
             THEN j ->> '$.device.app_version' END AS app_version,
        "partition", "offset", "timestamp" AS record_time, reason
    FROM rejected
    WHERE k_event_id = 'VARCHAR' AND k_event_type = 'VARCHAR' AND k_ts = 'VARCHAR'
      AND moment >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND moment <= "timestamp" + INTERVAL 1 DAY
      AND lower(trim(j ->> '$.event_type')) IN ('page_view', 'product_view', 'search',
          'add_to_cart', 'remove_from_cart', 'checkout_started', 'login', 'logout', 'app_error')
    ORDER BY j ->> '$.event_id', "timestamp", "partition", "offset"
)
SELECT * FROM recovered WHERE event_id NOT IN (SELECT event_id FROM valid_events)
"""

# Events with the start of their device's session.
_IN_SESSIONS = _SESSIONS + """,
placed AS (
    SELECT e.*, s.session_start FROM valid_events e JOIN sess s
      ON e.anon_id = s.anon_id AND e.event_time >= s.session_start
     AND e.event_time <= s.session_end - INTERVAL 30 MINUTE
)
"""

PAGE_FLOW_SQL = _IN_SESSIONS + """,
seen AS (
    SELECT anon_id, session_start, event_time, event_id, page,
           lag(page) OVER w AS before, lead(page) OVER w AS after
    FROM placed WHERE page IS NOT NULL
    WINDOW w AS (PARTITION BY anon_id, session_start ORDER BY event_time, event_id)
),
steps AS (
    SELECT anon_id, session_start, before AS from_page, page AS to_page
    FROM seen WHERE before IS DISTINCT FROM page
    UNION ALL SELECT anon_id, session_start, page, NULL FROM seen WHERE after IS NULL
)
SELECT from_page, to_page, count(*) AS n_steps,
       count(DISTINCT (anon_id, session_start)) AS n_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps GROUP BY from_page, to_page
"""

PEAK_CONCURRENT_SESSIONS_SQL = _SESSIONS + """,
hours AS (
    SELECT s.*, unnest(generate_series(date_trunc('hour', session_start),
        date_trunc('hour', session_end - INTERVAL 1 MICROSECOND), INTERVAL 1 HOUR)) AS hour
    FROM sess s
),
instants AS (
    SELECT DISTINCT hour, hour AS moment FROM hours
    UNION SELECT hour, session_start FROM hours WHERE session_start >= hour
),
levels AS (
    SELECT i.hour, i.moment, count(*) AS n FROM instants i JOIN hours h
      ON h.hour = i.hour AND h.session_start <= i.moment AND h.session_end > i.moment
    GROUP BY ALL
    UNION ALL SELECT hour, hour, 0 FROM hours
),
peaks AS (
    SELECT hour, max(n) AS peak_sessions, arg_min(moment, (-n, moment)) AS peak_at
    FROM levels GROUP BY hour
)
SELECT hour, any_value(peak_sessions) AS peak_sessions, any_value(peak_at) AS peak_at,
       count(*) FILTER (WHERE session_start >= hour) AS n_started,
       sum(epoch_us(least(session_end, hour + INTERVAL 1 HOUR))
           - epoch_us(greatest(session_start, hour))) / 3600000000 AS avg_open
FROM hours JOIN peaks USING (hour) GROUP BY hour
"""


FAILED_PAYMENT_RECOVERY_SQL = VALID_UPDATES_CTE + """,
failed AS (
    SELECT DISTINCT ON (v.payment_id) v.payment_id, s.user_id, v.event_time AS t,
           coalesce(v.failure_reason, 'unknown') AS failure_reason, v.method
    FROM valid_updates v JOIN status_rows s USING (payment_id)
    WHERE v.status = 'failed' ORDER BY v.payment_id, v.update_seq
),
tries AS (
    SELECT f.payment_id, c.payment_id AS retry, f.t
    FROM failed f JOIN status_rows s ON s.user_id = f.user_id AND s.payment_id <> f.payment_id
    JOIN valid_updates c ON c.payment_id = s.payment_id AND c.status = 'created'
     AND c.event_time > f.t AND c.event_time <= f.t + INTERVAL 24 HOURS
),
good AS (
    SELECT r.payment_id, epoch_us(min(c.event_time)) / 1e6 - epoch_us(any_value(r.t)) / 1e6 AS s
    FROM tries r JOIN captures c ON c.payment_id = r.retry
     AND c.event_time > r.t AND c.event_time <= r.t + INTERVAL 24 HOURS
    GROUP BY 1
)
SELECT failure_reason, method, count(*) AS n_failed,
       count(*) FILTER (WHERE payment_id IN (SELECT payment_id FROM tries)) AS n_retried,
       count(g.s) AS n_recovered, count(g.s) / count(*) AS recovery_rate,
       round(quantile_disc(g.s, 0.5), 6) AS median_seconds
FROM failed LEFT JOIN good g USING (payment_id) GROUP BY 1, 2
"""

# Current users, owners and EUR amounts of payments come from the statements above.
CUSTOMER_OVERVIEW_SQL = f"""
WITH current_users AS ({USER_PROFILE_MERGE_SQL}),
owners AS ({PAYMENT_STATUS_TABLE_SQL}),
amounts AS ({NET_REVENUE_DAILY_SQL.split("SELECT CAST(t AS DATE) AS day")[0]}
    SELECT payment_id, kind, eur FROM e),
active AS ({VALID_EVENTS_CTE}
    SELECT user_id, count(*) AS n_events,
           count(*) FILTER (WHERE event_type = 'checkout_started') AS n_checkouts,
           max(event_time) AS last_event_time
    FROM valid_events GROUP BY 1),
money AS (
    SELECT user_id, count(DISTINCT payment_id) FILTER (WHERE kind = 'captured') AS n_captured,
           count(*) FILTER (WHERE kind = 'charged_back') AS n_chargebacks,
           sum(eur) FILTER (WHERE kind = 'captured') AS captured_eur,
           sum(eur) FILTER (WHERE kind = 'refunded') AS refunded_eur,
           sum(eur) FILTER (WHERE kind = 'charged_back') AS charged_back_eur
    FROM amounts JOIN owners USING (payment_id) GROUP BY 1
)
SELECT u.user_id, u.segment, upper(trim(u.country)) AS country, u.signup_at,
       coalesce(n_events, 0) AS n_events, coalesce(n_checkouts, 0) AS n_checkouts,
       last_event_time, coalesce(n_captured, 0) AS n_captured,
       coalesce(n_chargebacks, 0) AS n_chargebacks, coalesce(captured_eur, 0) AS captured_eur,
       coalesce(refunded_eur, 0) AS refunded_eur,
       coalesce(charged_back_eur, 0) AS charged_back_eur
FROM current_users u LEFT JOIN active USING (user_id) LEFT JOIN money USING (user_id)
"""


def oracle_statements() -> dict[str, str]:
    return {
        "quarantine_repair_replay": QUARANTINE_REPAIR_REPLAY_SQL,
        "page_flow": PAGE_FLOW_SQL,
        "peak_concurrent_sessions": PEAK_CONCURRENT_SESSIONS_SQL,
        "stalled_payment_alerts": STALLED_PAYMENT_ALERTS_SQL,
        "revenue_restatement_daily": REVENUE_RESTATEMENT_DAILY_SQL,
        "checkout_risk_features": CHECKOUT_RISK_FEATURES_SQL,
        "retention_cohorts": RETENTION_COHORTS_SQL,
        "payment_quarantine": PAYMENT_QUARANTINE_SQL,
        "ingest_app_events": INGEST_APP_EVENTS_SQL,
        "quarantine_app_records": QUARANTINE_APP_RECORDS_SQL,
        "daily_active_users": DAILY_ACTIVE_USERS_SQL,
        "hourly_event_metrics": HOURLY_EVENT_METRICS_SQL,
        "error_events": ERROR_EVENTS_SQL,
        "consumer_offset_gaps": CONSUMER_OFFSET_GAPS_SQL,
        "minute_throughput": MINUTE_THROUGHPUT_SQL,
        "payment_landing_ingest": PAYMENT_LANDING_INGEST_SQL,
        "user_running_totals": USER_RUNNING_TOTALS_SQL,
        "file_stream": FILE_STREAM_SQL,
        "file_sink": FILE_SINK_SQL,
        "upsert_sink": UPSERT_SINK_SQL,
        "filter_project": FILTER_PROJECT_SQL,
        "json_fields": JSON_FIELDS_SQL,
        "enrich": ENRICH_SQL,
        "interval_join": INTERVAL_JOIN_SQL,
        "interval_left_join": INTERVAL_LEFT_JOIN_SQL,
        "running_totals": RUNNING_TOTALS_SQL,
        "tumbling": TUMBLING_SQL,
        "sliding": SLIDING_SQL,
        "sessions": SESSIONS_SQL,
        "window_rollup": WINDOW_ROLLUP_SQL,
        "window_distinct": WINDOW_DISTINCT_SQL,
        "window_top_k": WINDOW_TOP_K_SQL,
        "keyed_process": KEYED_PROCESS_SQL,
        "payload_field_profile": PAYLOAD_FIELD_PROFILE_SQL,
        "topic_decode": TOPIC_DECODE_SQL,
        "payment_status_table": PAYMENT_STATUS_TABLE_SQL,
        "fx_as_of_join": FX_AS_OF_JOIN_SQL,
        "hourly_revenue_eur": HOURLY_REVENUE_EUR_SQL,
        "rolling_24h_revenue": ROLLING_24H_REVENUE_SQL,
        "chargeback_rate_by_method": CHARGEBACK_RATE_BY_METHOD_SQL,
        "net_revenue_daily": NET_REVENUE_DAILY_SQL,
        "late_chargeback_attach": LATE_CHARGEBACK_ATTACH_SQL,
        "payment_state_violations": PAYMENT_STATE_VIOLATIONS_SQL,
        "spend_alerts": SPEND_ALERTS_SQL,
        "user_profile_merge": USER_PROFILE_MERGE_SQL,
        "scd2_user_history": SCD2_USER_HISTORY_SQL,
        "users_as_of_event": USERS_AS_OF_EVENT_SQL,
        "gdpr_user_erasure": GDPR_USER_ERASURE_SQL,
        "new_user_activation": NEW_USER_ACTIVATION_SQL,
        "enrich_events_with_users": ENRICH_EVENTS_WITH_USERS_SQL,
        "enrich_events_with_products": ENRICH_EVENTS_WITH_PRODUCTS_SQL,
        "user_sessions": USER_SESSIONS_SQL,
        "session_metrics_daily": SESSION_METRICS_DAILY_SQL,
        "cart_abandonment": CART_ABANDONMENT_SQL,
        "product_coview_pairs": PRODUCT_COVIEW_PAIRS_SQL,
        "checkout_payment_match": CHECKOUT_PAYMENT_MATCH_SQL,
        "abandoned_checkouts": ABANDONED_CHECKOUTS_SQL,
        "orphan_payments": ORPHAN_PAYMENTS_SQL,
        "checkout_ref_check": CHECKOUT_REF_CHECK_SQL,
        "payment_latency_stats": PAYMENT_LATENCY_STATS_SQL,
        "cart_to_checkout": CART_TO_CHECKOUT_SQL,
        "conversion_funnel_daily": CONVERSION_FUNNEL_DAILY_SQL,
        "daily_rollup_from_hourly": DAILY_ROLLUP_FROM_HOURLY_SQL,
        "daily_top_products": DAILY_TOP_PRODUCTS_SQL,
        "trending_products": TRENDING_PRODUCTS_SQL,
        "category_hourly_views": CATEGORY_HOURLY_VIEWS_SQL,
        "sliding_error_rate": SLIDING_ERROR_RATE_SQL,
        "user_daily_activity_upsert": USER_DAILY_ACTIVITY_UPSERT_SQL,
        "deduplicate_events": DEDUPLICATE_EVENTS_SQL,
        "device_fields": DEVICE_FIELDS_SQL,
        "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
        "out_of_order_rate": OUT_OF_ORDER_RATE_SQL,
        "event_time_skew_report": EVENT_TIME_SKEW_REPORT_SQL,
        "event_lag_distribution": EVENT_LAG_DISTRIBUTION_SQL,
        "late_event_drops": LATE_EVENT_DROPS_SQL,
        "header_producer_stats": HEADER_PRODUCER_STATS_SQL,
        "top_keys_hourly": TOP_KEYS_HOURLY_SQL,
        "heavy_hitter_keys_approx": HEAVY_HITTER_KEYS_APPROX_SQL,
        "event_volume_anomalies": EVENT_VOLUME_ANOMALIES_SQL,
        "error_spike_alerts": ERROR_SPIKE_ALERTS_SQL,
        "failed_payment_recovery": FAILED_PAYMENT_RECOVERY_SQL,
        "customer_overview": CUSTOMER_OVERVIEW_SQL,
    }
