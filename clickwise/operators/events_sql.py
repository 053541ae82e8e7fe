"""Reference SQL (DuckDB dialect) for message decoding and the operators over
accepted events.

Each constant is a complete query over views named after the stored tables
(``event_messages``, ``consumer_state``); tests run it in DuckDB and compare it
with the Spark operator.  The common steps are CTE text shared between them.
"""

# Decoded messages: payload text, JSON object check, the eight fields, the
# parsed time and the first failing reason.
DECODED_CTE = r"""
raw AS (
    SELECT "partition", "offset", "key", "value", try(decode("value")) AS s
    FROM event_messages
),
obj AS (
    SELECT *, CASE WHEN s IS NOT NULL AND coalesce(try(json_type(s)), '') = 'OBJECT' THEN s::JSON END AS j
    FROM raw
),
decoded AS (
    SELECT "partition", "offset", "key", "value",
        CASE WHEN json_type(j, '$.event_id') = 'VARCHAR' THEN json_extract_string(j, '$.event_id') END AS event_id,
        CASE WHEN json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT')
              AND json_extract_string(j, '$.user_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
             THEN json_extract_string(j, '$.user_id')::INTEGER END AS user_id,
        CASE WHEN json_type(j, '$.item_id') IN ('UBIGINT', 'BIGINT')
              AND json_extract_string(j, '$.item_id')::HUGEINT BETWEEN -2147483648 AND 2147483647
             THEN json_extract_string(j, '$.item_id')::INTEGER END AS item_id,
        CASE WHEN json_type(j, '$.event_type') = 'VARCHAR' THEN json_extract_string(j, '$.event_type') END AS event_type,
        coalesce(json_extract_string(j, '$.event_time'), json_extract_string(j, '$.timestamp')) AS time_text,
        CASE WHEN json_type(j, '$.device') = 'VARCHAR' THEN json_extract_string(j, '$.device') END AS device,
        CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') END AS country,
        CASE WHEN json_type(j, '$.session_id') = 'VARCHAR' THEN json_extract_string(j, '$.session_id') END AS session_id,
        j IS NOT NULL AS is_object
    FROM obj
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(time_text,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})')
             THEN try_cast(time_text AS TIMESTAMPTZ) END AS event_time
    FROM decoded
),
classified AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'payload'
             WHEN user_id IS NULL THEN 'user'
             WHEN event_type IS NULL THEN 'event_type'
             WHEN event_time IS NULL THEN 'time' END AS reason
    FROM timed
),
accepted AS (
    SELECT "partition", "offset", user_id, item_id, event_type, event_time, epoch_us(event_time) AS t
    FROM classified WHERE reason IS NULL
)
"""

JSON_EVENT_DECODE = "WITH " + DECODED_CTE + r"""
SELECT "partition", "offset", event_id, user_id, item_id, event_type, time_text AS event_time,
       device, country, session_id
FROM classified
"""

EVENT_TIME_PARSE = "WITH " + DECODED_CTE + r"""
SELECT "partition", "offset", time_text, event_time FROM classified
"""

INVALID_MESSAGE_QUARANTINE = "WITH " + DECODED_CTE + r"""
SELECT "partition", "offset", "key", "value", reason FROM classified WHERE reason IS NOT NULL
"""

INTERACTION_PROJECTION = "WITH " + DECODED_CTE + r"""
SELECT user_id, item_id, event_type, event_time FROM classified
"""

REJECT_REASON_COUNTS = "WITH " + DECODED_CTE + r"""
SELECT reason, count(*) AS rejected_messages, count(DISTINCT "partition") AS partitions
FROM classified WHERE reason IS NOT NULL GROUP BY reason
"""

# Every event is in the five windows whose start is a whole minute in
# (t - 5 min, t].
SLIDING_EVENT_COUNTS = "WITH " + DECODED_CTE + r"""
, expanded AS (
    SELECT user_id, event_type,
           time_bucket(INTERVAL 1 MINUTE, event_time) - INTERVAL (k) MINUTE AS window_start
    FROM accepted, range(0, 5) AS r(k)
)
SELECT user_id,
       {'start': window_start, 'end': window_start + INTERVAL 5 MINUTE} AS "window",
       count(*) FILTER (WHERE event_type = 'view') AS views_5m,
       count(*) FILTER (WHERE event_type = 'click') AS clicks_5m,
       count(*) FILTER (WHERE event_type = 'search') AS searches_5m,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts_5m,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases_5m
FROM expanded GROUP BY user_id, window_start
"""

_WATERMARKED_CTE = r"""
, marked AS (
    SELECT *, max(t) OVER (PARTITION BY user_id ORDER BY "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS m
    FROM accepted
),
flagged AS (
    SELECT *, t < m - 30000000 AS is_late FROM marked
)
"""

PER_USER_WATERMARK = "WITH " + DECODED_CTE + _WATERMARKED_CTE + r"""
SELECT "partition", "offset", user_id, event_time,
       make_timestamptz(m) AS max_event_time, make_timestamptz(m - 30000000) AS watermark
FROM flagged
"""

PER_USER_LATE_EVENTS = "WITH " + DECODED_CTE + _WATERMARKED_CTE + r"""
SELECT "partition", "offset", user_id, event_type, event_time,
       make_timestamptz(m - 30000000) AS watermark, (m - 30000000 - t) AS lateness_us
FROM flagged WHERE is_late
"""

LATE_EVENT_SUMMARY = "WITH " + DECODED_CTE + _WATERMARKED_CTE + r"""
SELECT user_id,
       count(*) AS accepted_events,
       count(*) FILTER (WHERE is_late) AS late_events,
       count(*) FILTER (WHERE NOT is_late AND t < m) AS out_of_order_events,
       max(m - 30000000 - t) FILTER (WHERE is_late) AS max_lateness_us
FROM flagged GROUP BY user_id
"""

# Brute force: every earlier-or-same non-late event of the user inside the
# window [M - 5 min, M] of each event.
TRAILING_EVENT_COUNTS = "WITH " + DECODED_CTE + _WATERMARKED_CTE + r"""
SELECT e."partition", e."offset", e.user_id, e.event_type, e.event_time,
       make_timestamptz(e.m) AS max_event_time, e.is_late,
       count(f.t) FILTER (WHERE f.event_type = 'view') AS views_5m,
       count(f.t) FILTER (WHERE f.event_type = 'click') AS clicks_5m,
       count(f.t) FILTER (WHERE f.event_type = 'search') AS searches_5m,
       count(f.t) FILTER (WHERE f.event_type = 'add_to_cart') AS add_to_carts_5m,
       count(f.t) FILTER (WHERE f.event_type = 'purchase') AS purchases_5m
FROM flagged e
LEFT JOIN flagged f
  ON f.user_id = e.user_id
 AND (f."partition" < e."partition" OR (f."partition" = e."partition" AND f."offset" <= e."offset"))
 AND NOT f.is_late
 AND f.t >= e.m - 300000000 AND f.t <= e.m
GROUP BY e."partition", e."offset", e.user_id, e.event_type, e.event_time, e.m, e.is_late
"""

SESSION_FUNNEL = "WITH " + DECODED_CTE + r""",
own AS (SELECT user_id, session_id, event_type, epoch_us(event_time) AS t FROM classified WHERE reason IS NULL AND session_id IS NOT NULL),
begun AS (
    SELECT user_id, session_id,
        min(t) FILTER (WHERE event_type = 'view') AS v, min(t) FILTER (WHERE event_type = 'click') AS c,
        min(t) FILTER (WHERE event_type = 'add_to_cart') AS a, min(t) FILTER (WHERE event_type = 'purchase') AS p
    FROM own GROUP BY ALL
)
SELECT user_id, session_id,
    CASE WHEN p IS NOT NULL THEN 'purchase' WHEN a IS NOT NULL THEN 'add_to_cart' WHEN c IS NOT NULL THEN 'click' WHEN v IS NOT NULL THEN 'view' END AS furthest_step,
    min(t) FILTER (WHERE event_type = 'click' AND t >= v) - any_value(v) AS view_to_click_us,
    min(t) FILTER (WHERE event_type = 'add_to_cart' AND t >= c) - any_value(c) AS click_to_add_to_cart_us,
    min(t) FILTER (WHERE event_type = 'purchase' AND t >= a) - any_value(a) AS add_to_cart_to_purchase_us
FROM begun JOIN own USING (user_id, session_id) GROUP BY user_id, session_id, v, c, a, p
"""

WINDOW_FEATURE_CORRECTIONS = f"""
SELECT * FROM ({SLIDING_EVENT_COUNTS})
WHERE "window"['end'] <= (WITH {DECODED_CTE} SELECT max(event_time) FROM accepted) - INTERVAL 30 SECONDS
"""

POINT_IN_TIME_FEATURES = "WITH " + DECODED_CTE + r""",
stored AS (
    SELECT user_id, "window"['end'] AS feature_window_end, max(views_5m) AS views_5m, max(clicks_5m) AS clicks_5m,
           max(searches_5m) AS searches_5m, max(add_to_carts_5m) AS add_to_carts_5m, max(purchases_5m) AS purchases_5m
    FROM window_features WHERE "window"['end'] IS NOT NULL GROUP BY ALL
)
SELECT a."partition", a."offset", a.user_id, a.item_id, a.event_type, a.event_time, s.* EXCLUDE (user_id)
FROM accepted a ASOF LEFT JOIN stored s
  ON a.user_id = s.user_id AND a.event_time - INTERVAL 30 SECONDS >= s.feature_window_end
"""
