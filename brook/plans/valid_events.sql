-- Valid app events, one per event_id, stated in DuckDB SQL over the
-- app_records table.  Used by the tests as an independent statement of the
-- validation rules.  Other statements append their own SELECT after this
-- WITH list, reading the "valid_events" and "checked" relations.
WITH raw AS (
    SELECT *, decode(value) AS txt
    FROM app_records
),
kinds AS (
    SELECT *,
        value IS NULL OR octet_length(value) = 0 AS is_null_value,
        coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) AS is_obj
    FROM raw
),
obj AS (
    SELECT *, CASE WHEN is_obj THEN txt END AS j
    FROM kinds
),
k AS (
    SELECT *,
        CASE WHEN is_obj THEN json_type(j, '$.event_id') END AS k_event_id,
        CASE WHEN is_obj THEN json_type(j, '$.event_type') END AS k_event_type,
        CASE WHEN is_obj THEN json_type(j, '$.ts') END AS k_ts,
        CASE WHEN is_obj THEN json_type(j, '$.user_id') END AS k_user_id,
        CASE WHEN is_obj THEN json_type(j, '$.anon_id') END AS k_anon_id,
        CASE WHEN is_obj THEN json_type(j, '$.session_id') END AS k_session_id,
        CASE WHEN is_obj THEN json_type(j, '$.page') END AS k_page,
        CASE WHEN is_obj THEN json_type(j, '$.device') END AS k_device,
        CASE WHEN is_obj THEN json_type(j, '$.product_id') END AS k_product_id,
        CASE WHEN is_obj THEN json_type(j, '$.qty') END AS k_qty,
        CASE WHEN is_obj THEN json_type(j, '$.price') END AS k_price,
        CASE WHEN is_obj THEN json_type(j, '$.amount') END AS k_amount,
        CASE WHEN is_obj THEN json_type(j, '$.currency') END AS k_currency,
        CASE WHEN is_obj THEN json_type(j, '$.query') END AS k_query,
        CASE WHEN is_obj THEN json_type(j, '$.error_code') END AS k_error_code
    FROM obj
),
t AS (
    SELECT *,
        CASE WHEN k_ts = 'VARCHAR' THEN j ->> '$.ts' END AS ts_text
    FROM k
),
p AS (
    SELECT *,
        CASE WHEN regexp_matches(ts_text,
            '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
            THEN try_cast(ts_text AS TIMESTAMPTZ) END AS event_time
    FROM t
),
checked AS (
    SELECT *,
        CASE
            WHEN is_null_value THEN 'null_value'
            WHEN NOT is_obj THEN 'bad_json'
            WHEN coalesce(k_event_id, 'NULL') = 'NULL'
              OR coalesce(k_event_type, 'NULL') = 'NULL'
              OR coalesce(k_ts, 'NULL') = 'NULL' THEN 'missing_field'
            WHEN k_event_id NOT IN ('VARCHAR', 'NULL')
              OR k_event_type NOT IN ('VARCHAR', 'NULL')
              OR k_ts NOT IN ('VARCHAR', 'NULL')
              OR k_anon_id NOT IN ('VARCHAR', 'NULL')
              OR k_session_id NOT IN ('VARCHAR', 'NULL')
              OR k_page NOT IN ('VARCHAR', 'NULL')
              OR k_currency NOT IN ('VARCHAR', 'NULL')
              OR k_query NOT IN ('VARCHAR', 'NULL')
              OR k_error_code NOT IN ('VARCHAR', 'NULL')
              OR k_device NOT IN ('OBJECT', 'NULL')
              OR k_user_id NOT IN ('UBIGINT', 'BIGINT', 'NULL')
              OR k_product_id NOT IN ('UBIGINT', 'BIGINT', 'NULL')
              OR k_qty NOT IN ('UBIGINT', 'BIGINT', 'NULL')
              OR k_price NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
              OR k_amount NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')
              THEN 'bad_type'
            WHEN event_time IS NULL
              OR event_time < TIMESTAMPTZ '2020-01-01 00:00:00+00'
              OR event_time > "timestamp" + INTERVAL 1 DAY THEN 'bad_time'
            WHEN lower(trim(j ->> '$.event_type')) NOT IN ('page_view',
                'product_view', 'search', 'add_to_cart', 'remove_from_cart',
                'checkout_started', 'login', 'logout', 'app_error')
                THEN 'unknown_type'
        END AS reason
    FROM p
),
typed AS (
    SELECT
        j ->> '$.event_id' AS event_id,
        lower(trim(j ->> '$.event_type')) AS event_type,
        event_time,
        CASE WHEN k_user_id <> 'NULL' THEN CAST(j ->> '$.user_id' AS BIGINT) END AS user_id,
        CASE WHEN k_anon_id <> 'NULL' THEN j ->> '$.anon_id' END AS anon_id,
        CASE WHEN k_session_id <> 'NULL' THEN j ->> '$.session_id' END AS session_id,
        CASE WHEN k_product_id <> 'NULL' THEN CAST(j ->> '$.product_id' AS BIGINT) END AS product_id,
        CASE WHEN k_qty <> 'NULL' THEN CAST(j ->> '$.qty' AS INTEGER) END AS qty,
        CASE WHEN k_price <> 'NULL' THEN CAST(j ->> '$.price' AS DECIMAL(12, 2)) END AS price,
        CASE WHEN k_amount <> 'NULL' THEN CAST(j ->> '$.amount' AS DECIMAL(12, 2)) END AS amount,
        CASE WHEN k_currency <> 'NULL' THEN j ->> '$.currency' END AS currency,
        CASE WHEN k_query <> 'NULL' THEN j ->> '$.query' END AS query,
        CASE WHEN k_page <> 'NULL' THEN j ->> '$.page' END AS page,
        CASE WHEN k_error_code <> 'NULL' THEN j ->> '$.error_code' END AS error_code,
        CASE WHEN json_type(j, '$.device.os') = 'VARCHAR' THEN j ->> '$.device.os' END AS os,
        CASE WHEN json_type(j, '$.device.app_version') = 'VARCHAR'
             THEN j ->> '$.device.app_version' END AS app_version,
        "partition", "offset", "timestamp" AS record_time,
        row_number() OVER (PARTITION BY j ->> '$.event_id'
                           ORDER BY "timestamp", "partition", "offset") AS delivery
    FROM checked
    WHERE reason IS NULL
),
valid_events AS (
    SELECT * EXCLUDE (delivery) FROM typed WHERE delivery = 1
)
