"""DuckDB SQL stating what jobs in :mod:`viewstar.plans.jobs` return.

Each constant states, independently of the Spark code, what one job returns
over the same tables registered as views under their names (``view_records``,
``tld_countries``, ``wh_product``, ...).  The test suite runs both and compares
the rows.  Jobs whose result depends on a model, a sketch or a family table
have no constant here; their tests check laws and accuracy instead.
"""

# Distinct records, decoded; reason is NULL for accepted records.  Shared by
# the constants below.
_EVENTS = r"""
recs AS (
    SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts, value FROM view_records
),
parsed AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, value,
           CASE WHEN value IS NOT NULL AND coalesce(try(json_valid(value)), false)
                     AND json_type(value) = 'OBJECT' THEN value::JSON END AS j
    FROM recs
),
fields AS (
    SELECT kafka_partition, kafka_offset, kafka_ts, value, j IS NOT NULL AS is_object,
           json_extract_string(j, '$.id') AS id,
           json_extract_string(j, '$.ip') AS ip,
           json_extract_string(j, '$.user_agent') AS user_agent,
           json_extract_string(j, '$.device_id') AS device_id,
           json_extract_string(j, '$.local_time') AS local_time,
           json_extract_string(j, '$.current_url') AS current_url,
           json_extract_string(j, '$.referrer_url') AS referrer_url,
           coalesce(json_extract_string(j, '$.email_address'),
                    json_extract_string(j, '$.email')) AS email_address,
           json_extract_string(j, '$.collection') AS collection,
           json_extract_string(j, '$.product_id') AS product_id,
           CASE WHEN json_type(j, '$.store_id') IN ('UBIGINT', 'BIGINT')
                     THEN try_cast(json_extract_string(j, '$.store_id') AS INTEGER)
                WHEN json_type(j, '$.store_id') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(j, '$.store_id'),
                                           '\s*[+-]?[0-9]+\s*')
                     THEN try_cast(regexp_extract(json_extract_string(j, '$.store_id'),
                                                  '[+-]?[0-9]+') AS INTEGER) END AS store_id,
           CASE WHEN json_type(j, '$.time_stamp') IN ('UBIGINT', 'BIGINT')
                     THEN try_cast(json_extract_string(j, '$.time_stamp') AS BIGINT)
                WHEN json_type(j, '$.time_stamp') = 'VARCHAR'
                     AND regexp_full_match(json_extract_string(j, '$.time_stamp'), '[0-9]+')
                     THEN try_cast(json_extract_string(j, '$.time_stamp') AS BIGINT)
                END AS time_stamp,
           j
    FROM parsed
),
dated AS (
    SELECT *,
           CASE WHEN length(local_time) = 19 AND regexp_full_match(local_time,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN try_cast(substr(local_time, 1, 10) AS DATE) END AS view_date
    FROM fields
),
events AS (
    SELECT *,
           CAST(substr(local_time, 12, 2) AS INTEGER) AS view_hour_raw,
           CASE WHEN NOT is_object THEN 'bad_json'
                WHEN view_date IS NULL THEN 'bad_local_time' END AS reason,
           string_split(current_url, '/')[3] AS current_host,
           string_split(referrer_url, '/')[3] AS referrer_host,
           CAST(floor(epoch(kafka_ts) / 86400) AS INTEGER) AS arrival_day
    FROM dated
),
accepted AS (
    SELECT *, CAST(view_hour_raw AS INTEGER) AS view_hour,
           CASE WHEN current_host IS NULL THEN NULL
                WHEN strpos(current_host, '.') = 0 THEN current_host
                ELSE regexp_extract(current_host, '[^.]*$') END AS domain,
           DATE '1970-01-01' + arrival_day AS arrival_date
    FROM events WHERE reason IS NULL
),
lookup AS (
    SELECT DISTINCT regexp_replace(regexp_extract(tld, '[^.]*$'), '\s+', '', 'g') AS domain,
           country
    FROM tld_countries
)"""

QUARANTINED_RECORDS_SQL = "WITH" + _EVENTS + """
SELECT kafka_partition, kafka_offset, reason, value FROM events WHERE reason IS NOT NULL
"""

DECODED_EVENTS_SQL = "WITH" + _EVENTS + """
SELECT kafka_partition, kafka_offset, id, time_stamp, ip, user_agent,
       json_extract_string(j, '$.resolution') AS resolution, device_id,
       json_extract_string(j, '$.api_version') AS api_version, store_id, local_time,
       json_extract_string(j, '$.show_recommendation') AS show_recommendation,
       current_url, referrer_url, email_address, collection, product_id
FROM events WHERE is_object
"""

EVENT_FIELDS_SQL = "WITH" + _EVENTS + """
SELECT kafka_partition, kafka_offset, product_id, store_id, user_agent, view_date, view_hour,
       current_host, domain, referrer_host
FROM accepted
"""

LOOKUP_PAIRS_SQL = "WITH" + _EVENTS + """
SELECT domain, country FROM lookup
"""

URL_HOSTS_SQL = "WITH" + _EVENTS + """
SELECT DISTINCT url, string_split(url, '/')[3] AS host
FROM (SELECT current_url AS url FROM accepted UNION ALL SELECT referrer_url FROM accepted)
WHERE url IS NOT NULL
"""

HOST_TLDS_SQL = "WITH" + _EVENTS + """
SELECT DISTINCT current_host AS host, domain AS tld FROM accepted WHERE current_host IS NOT NULL
"""

NORMALIZED_HOSTS_SQL = "WITH" + _EVENTS + """,
n AS (
    SELECT DISTINCT current_host AS host,
           lower(regexp_replace(regexp_replace(current_host, '[?#].*$', '', 's'),
                                '(\\.|:[0-9]+)+$', '')) AS normalized_host
    FROM accepted WHERE current_host IS NOT NULL
)
SELECT host, normalized_host,
       CASE WHEN strpos(normalized_host, '.') = 0 THEN normalized_host
            ELSE regexp_extract(normalized_host, '[^.]*$') END AS normalized_tld
FROM n
"""

LOCAL_TIME_PARTS_SQL = "WITH" + _EVENTS + """
SELECT DISTINCT local_time, view_date IS NOT NULL AS valid,
       CAST(year(view_date) AS INTEGER) AS year, CAST(month(view_date) AS INTEGER) AS month,
       CAST(day(view_date) AS INTEGER) AS day,
       CASE WHEN view_date IS NOT NULL THEN CAST(substr(local_time, 12, 2) AS INTEGER) END AS hour
FROM events WHERE is_object AND local_time IS NOT NULL
"""

DISTINCT_MEMBERS_SQL = "WITH" + _EVENTS + """
SELECT DISTINCT 'product' AS dimension, product_id AS member FROM accepted
UNION SELECT DISTINCT 'store', CAST(store_id AS VARCHAR) FROM accepted
UNION SELECT DISTINCT 'referrer', referrer_host FROM accepted
UNION SELECT DISTINCT 'domain', domain FROM accepted
"""

NEW_MEMBERS_SQL = "WITH" + _EVENTS + """
SELECT 'product' AS dimension, product_id AS member FROM accepted
EXCEPT SELECT 'product', product_id FROM wh_product
UNION ALL (SELECT 'store', CAST(store_id AS VARCHAR) FROM accepted
           EXCEPT SELECT 'store', CAST(store_id AS VARCHAR) FROM wh_store)
UNION ALL (SELECT 'referrer', referrer_host FROM accepted
           EXCEPT SELECT 'referrer', referrer_url FROM wh_referrer)
"""

COUNTRY_MATCHES_SQL = "WITH" + _EVENTS + """
SELECT a.domain, l.country, count(*) AS views
FROM accepted a JOIN lookup l ON a.domain = l.domain
GROUP BY a.domain, l.country
"""

RESOLVED_PRODUCT_KEYS_SQL = "WITH" + _EVENTS + """
SELECT a.kafka_partition, a.kafka_offset, a.product_id, p.id AS product_key
FROM accepted a LEFT JOIN wh_product p ON a.product_id = p.product_id
"""

RESOLVED_DATE_KEYS_SQL = "WITH" + _EVENTS + """
SELECT a.kafka_partition, a.kafka_offset, d.id AS date_key
FROM accepted a LEFT JOIN wh_date d
  ON year(a.view_date) = d.year AND month(a.view_date) = d.month
 AND day(a.view_date) = d.day AND a.view_hour = d.hour
"""

WHOLE_DAY_MEMBERS_SQL = """
SELECT id, year, month, day FROM wh_date WHERE hour = 24
"""

DAY_HOUR_MEMBERS_SQL = "WITH" + _EVENTS + """
SELECT DISTINCT CAST(year(view_date) AS INTEGER) AS year,
       CAST(month(view_date) AS INTEGER) AS month, CAST(day(view_date) AS INTEGER) AS day,
       CAST(h AS INTEGER) AS hour
FROM accepted, range(0, 25) t(h)
"""

NEW_PRODUCTS_SQL = "WITH" + _EVENTS + """
SELECT product_id FROM accepted WHERE product_id IS NOT NULL
EXCEPT SELECT product_id FROM wh_product
"""

NEW_STORES_SQL = "WITH" + _EVENTS + """
SELECT store_id FROM accepted WHERE store_id IS NOT NULL
EXCEPT SELECT store_id FROM wh_store
"""

NEW_REFERRERS_SQL = "WITH" + _EVENTS + """
SELECT referrer_host AS referrer_url FROM accepted WHERE referrer_host IS NOT NULL
EXCEPT SELECT referrer_url FROM wh_referrer
"""

NEW_COUNTRIES_SQL = "WITH" + _EVENTS + """
SELECT DISTINCT a.domain, l.country AS country_name
FROM accepted a JOIN lookup l ON a.domain = l.domain
EXCEPT SELECT domain, country_name FROM wh_country
"""

NEW_DATES_SQL = "WITH" + _EVENTS + """,
days AS (
    SELECT DISTINCT CAST(year(view_date) AS INTEGER) AS year,
           CAST(month(view_date) AS INTEGER) AS month, CAST(day(view_date) AS INTEGER) AS day
    FROM accepted
    EXCEPT SELECT year, month, day FROM wh_date
)
SELECT year, month, day, CAST(h AS INTEGER) AS hour FROM days, range(0, 25) t(h)
"""

TOP_PRODUCTS_SQL = "WITH" + _EVENTS + """,
c AS (
    SELECT product_id, count(*) AS views FROM accepted
    WHERE view_date = DATE '2024-06-10' AND product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       product_id, views
FROM c ORDER BY views DESC, product_id LIMIT 10
"""

TOP_COUNTRIES_SQL = "WITH" + _EVENTS + """,
c AS (
    SELECT l.country AS country_name, count(*) AS views
    FROM accepted a JOIN lookup l ON a.domain = l.domain
    WHERE a.view_date = DATE '2024-06-10' GROUP BY l.country
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, country_name) AS INTEGER) AS rank,
       country_name, views
FROM c ORDER BY views DESC, country_name LIMIT 10
"""

TOP_REFERRERS_SQL = "WITH" + _EVENTS + """,
c AS (
    SELECT referrer_host, count(*) AS views FROM accepted
    WHERE view_date = DATE '2024-06-10' AND referrer_host IS NOT NULL GROUP BY referrer_host
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, referrer_host) AS INTEGER) AS rank,
       referrer_host, views
FROM c ORDER BY views DESC, referrer_host LIMIT 5
"""

STORE_VIEWS_BY_COUNTRY_SQL = "WITH" + _EVENTS + """,
c AS (
    SELECT l.country AS country_name, a.store_id, count(*) AS views
    FROM accepted a JOIN lookup l ON a.domain = l.domain
    WHERE a.store_id IS NOT NULL GROUP BY l.country, a.store_id
)
SELECT country_name,
       CAST(row_number() OVER (PARTITION BY country_name ORDER BY views DESC, store_id)
            AS INTEGER) AS rank,
       store_id, views
FROM c
"""

PRODUCT_HOURLY_VIEWS_SQL = "WITH" + _EVENTS + """,
p AS (SELECT DISTINCT product_id FROM accepted
      WHERE view_date = DATE '2024-06-10' AND product_id IS NOT NULL),
c AS (SELECT product_id, view_hour, count(*) AS views FROM accepted
      WHERE view_date = DATE '2024-06-10' AND product_id IS NOT NULL
      GROUP BY product_id, view_hour)
SELECT p.product_id, CAST(h AS INTEGER) AS hour, coalesce(c.views, 0) AS views
FROM p CROSS JOIN range(0, 24) t(h)
LEFT JOIN c ON c.product_id = p.product_id AND c.view_hour = h
"""

PRODUCT_DAILY_TREND_SQL = "WITH" + _EVENTS + """,
c AS (SELECT product_id, view_date, count(*) AS views FROM accepted
      WHERE product_id IS NOT NULL GROUP BY product_id, view_date)
SELECT a.product_id, a.view_date, a.views,
       (SELECT sum(b.views) FROM c b WHERE b.product_id = a.product_id
          AND b.view_date BETWEEN a.view_date - 6 AND a.view_date) / 7.0 AS avg_7d
FROM c a
"""

PRODUCT_RANK_CHANGE_SQL = "WITH" + _EVENTS + """,
c AS (SELECT view_date, product_id, count(*) AS views FROM accepted
      WHERE product_id IS NOT NULL GROUP BY view_date, product_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY view_date
                                         ORDER BY views DESC, product_id) AS INTEGER) AS rank
      FROM c),
t AS (SELECT * FROM r WHERE rank <= 10)
SELECT t.view_date, t.rank, t.product_id, t.views, p.rank AS prev_rank,
       CAST(p.rank - t.rank AS INTEGER) AS change
FROM t LEFT JOIN t p ON p.product_id = t.product_id AND p.view_date = t.view_date - 1
"""

HOURLY_TRAFFIC_PROFILE_SQL = "WITH" + _EVENTS + """,
c AS (SELECT l.country AS country_name, a.view_hour AS hour, count(*) AS views
      FROM accepted a JOIN lookup l ON a.domain = l.domain GROUP BY l.country, a.view_hour)
SELECT country_name, hour, views,
       views / sum(views) OVER (PARTITION BY country_name) AS share
FROM c
"""

BOT_TRAFFIC_SHARE_SQL = "WITH" + _EVENTS + """,
c AS (SELECT view_date, count(*) AS views,
             CAST(sum(CASE WHEN regexp_matches(lower(user_agent),
                                'bot|crawl|spider|curl|python-requests') THEN 1 ELSE 0 END)
                  AS BIGINT) AS bot_views
      FROM accepted GROUP BY view_date)
SELECT view_date, views, bot_views, bot_views / views AS bot_share FROM c
"""

OPTION_POPULARITY_SQL = "WITH" + _EVENTS + """,
o AS (SELECT product_id, unnest(from_json(json_extract(j, '$.option'),
        '[{"option_label":"VARCHAR","option_id":"VARCHAR","value_label":"VARCHAR","value_id":"VARCHAR"}]'))
        AS o
      FROM accepted WHERE json_type(j, '$.option') = 'ARRAY')
SELECT o.option_label AS option_label, o.value_label AS value_label,
       count(*) AS selections, count(DISTINCT product_id) AS products
FROM o GROUP BY 1, 2
"""

REFERRER_PRODUCT_TOP_SQL = "WITH" + _EVENTS + """,
c AS (SELECT referrer_host, product_id, count(*) AS views FROM accepted
      WHERE referrer_host IS NOT NULL AND product_id IS NOT NULL
      GROUP BY referrer_host, product_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY referrer_host
                                         ORDER BY views DESC, product_id) AS INTEGER) AS rank
      FROM c)
SELECT referrer_host, rank, product_id, views FROM r WHERE rank <= 3
"""

COLLECTION_MIX_DAILY_SQL = "WITH" + _EVENTS + """,
c AS (SELECT view_date, collection, count(*) AS records FROM accepted
      GROUP BY view_date, collection)
SELECT view_date, collection, records,
       records / sum(records) OVER (PARTITION BY view_date) AS share
FROM c
"""

VIEWS_ROLLUP_SQL = "WITH" + _EVENTS + """,
v AS (SELECT l.country AS country_name, a.store_id, a.view_date
      FROM accepted a JOIN lookup l ON a.domain = l.domain)
SELECT 3 AS level, country_name, store_id, view_date, count(*) AS views
FROM v GROUP BY country_name, store_id, view_date
UNION ALL SELECT 2, country_name, store_id, NULL, count(*) FROM v GROUP BY country_name, store_id
UNION ALL SELECT 1, country_name, NULL, NULL, count(*) FROM v GROUP BY country_name
UNION ALL SELECT 0, NULL, NULL, NULL, count(*) FROM v
"""

WAREHOUSE_TOP_PRODUCTS_SQL = """
WITH c AS (
    SELECT p.product_id, count(*) AS views
    FROM wh_fact_hour f
    JOIN wh_date d ON f.date_id = d.id
    JOIN wh_product p ON f.product_id = p.id
    WHERE d.year = 2024 AND d.month = 5 AND d.day = 20 AND p.product_id IS NOT NULL
    GROUP BY p.product_id
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank,
       product_id, views
FROM c ORDER BY views DESC, product_id LIMIT 10
"""

WAREHOUSE_TOP_COUNTRIES_SQL = """
WITH c AS (
    SELECT k.country_name, count(*) AS views
    FROM wh_fact_day f
    JOIN wh_date d ON f.date_id = d.id
    JOIN wh_country k ON f.country_id = k.id
    WHERE d.year = 2024 AND d.month = 5 AND d.day = 20 AND d.hour = 24
    GROUP BY k.country_name
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, country_name) AS INTEGER) AS rank,
       country_name, views
FROM c ORDER BY views DESC, country_name LIMIT 10
"""

WAREHOUSE_STORE_VIEWS_SQL = """
WITH c AS (
    SELECT k.country_name, s.store_id, count(*) AS views
    FROM wh_fact_country f
    JOIN wh_store s ON f.store_id = s.id
    JOIN wh_country k ON f.country_id = k.id
    WHERE s.store_id IS NOT NULL
    GROUP BY k.country_name, s.store_id
)
SELECT country_name,
       CAST(row_number() OVER (PARTITION BY country_name ORDER BY views DESC, store_id)
            AS INTEGER) AS rank,
       store_id, views
FROM c
"""

FIRST_ARRIVALS_SQL = "WITH" + _EVENTS + """,
r AS (SELECT id, kafka_partition, kafka_offset,
             row_number() OVER (PARTITION BY id ORDER BY kafka_ts, kafka_partition,
                                kafka_offset) AS rn,
             count(*) OVER (PARTITION BY id) AS copies
      FROM accepted WHERE id IS NOT NULL)
SELECT id, kafka_partition, kafka_offset, copies FROM r WHERE rn = 1
"""

QUALITY_DAILY_SQL = "WITH" + _EVENTS + """,
e AS (SELECT *, DATE '1970-01-01' + arrival_day AS arrival_date FROM events),
acc AS (SELECT *,
          CASE WHEN id IS NULL THEN 0
               WHEN row_number() OVER (PARTITION BY id ORDER BY kafka_ts, kafka_partition,
                                       kafka_offset) > 1 THEN 1 ELSE 0 END AS redelivered,
          CASE WHEN arrival_date - view_date > 1 THEN 1 ELSE 0 END AS late
        FROM e WHERE reason IS NULL)
SELECT a.arrival_date, a.records, a.accepted, a.bad_json, a.bad_local_time,
       coalesce(b.redelivered, 0) AS redelivered, coalesce(b.late, 0) AS late
FROM (SELECT arrival_date, count(*) AS records,
             CAST(sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS accepted,
             CAST(sum(CASE WHEN reason = 'bad_json' THEN 1 ELSE 0 END) AS BIGINT) AS bad_json,
             CAST(sum(CASE WHEN reason = 'bad_local_time' THEN 1 ELSE 0 END) AS BIGINT)
                 AS bad_local_time
      FROM e GROUP BY arrival_date) a
LEFT JOIN (SELECT arrival_date, CAST(sum(redelivered) AS BIGINT) AS redelivered,
                  CAST(sum(late) AS BIGINT) AS late
           FROM acc GROUP BY arrival_date) b ON a.arrival_date = b.arrival_date
"""

UNKNOWN_TLDS_SQL = "WITH" + _EVENTS + """
SELECT domain, count(*) AS views FROM accepted
WHERE domain IS NULL OR domain NOT IN (SELECT domain FROM lookup)
GROUP BY domain
"""

SHARED_TLD_FANOUT_SQL = "WITH" + _EVENTS + """,
s AS (SELECT domain, CAST(count(*) AS INTEGER) AS countries FROM lookup
      GROUP BY domain HAVING count(*) > 1),
v AS (SELECT domain, count(*) AS views FROM accepted GROUP BY domain)
SELECT s.domain, s.countries, coalesce(v.views, 0) AS views,
       coalesce(v.views, 0) * s.countries AS fact_rows
FROM s LEFT JOIN v ON s.domain = v.domain
"""

LATE_EVENTS_SQL = "WITH" + _EVENTS + """
SELECT arrival_date, view_date, count(*) AS records FROM accepted
WHERE arrival_date - view_date > 1 GROUP BY arrival_date, view_date
"""

HOURLY_DAILY_RECONCILIATION_SQL = """
WITH d AS (SELECT id, make_date(year, month, day) AS view_date FROM wh_date),
h AS (SELECT d.view_date, count(*) AS n FROM wh_fact_hour f JOIN d ON f.date_id = d.id
      GROUP BY d.view_date),
y AS (SELECT d.view_date, count(*) AS n FROM wh_fact_day f JOIN d ON f.date_id = d.id
      GROUP BY d.view_date),
dates AS (SELECT DISTINCT view_date FROM d)
SELECT dates.view_date, coalesce(h.n, 0) AS hourly_views, coalesce(y.n, 0) AS daily_rows,
       coalesce(y.n, 0) - coalesce(h.n, 0) AS difference
FROM dates LEFT JOIN h ON h.view_date = dates.view_date
LEFT JOIN y ON y.view_date = dates.view_date
"""

_SESSION_IDS = """,
v AS (SELECT device_id, time_stamp AS ts FROM accepted
      WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL),
o AS (SELECT device_id, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY device_id ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY device_id ORDER BY ts) > 1800
                  THEN 1 ELSE 0 END AS s
      FROM v),
g AS (SELECT device_id, ts,
             sum(s) OVER (PARTITION BY device_id ORDER BY ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o),
sessions AS (SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS views
             FROM g GROUP BY device_id, sid)"""

DEVICE_SESSIONS_SQL = "WITH" + _EVENTS + _SESSION_IDS + """
SELECT device_id, make_timestamp(first_ts * 1000000) AS session_start,
       make_timestamp(last_ts * 1000000) AS session_end, views
FROM sessions
"""

SESSION_SUMMARY_SQL = "WITH" + _EVENTS + _SESSION_IDS + """
SELECT DATE '1970-01-01' + CAST(floor(first_ts / 86400) AS INTEGER) AS session_date,
       count(*) AS sessions, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(CASE WHEN views = 1 THEN 1 ELSE 0 END) AS BIGINT) AS single_view_sessions,
       sum(views) / count(*) AS avg_views, avg(last_ts - first_ts) AS avg_seconds
FROM sessions GROUP BY 1
"""

PRODUCT_CO_VIEWS_SQL = "WITH" + _EVENTS + """,
b AS (SELECT DISTINCT device_id, view_date, product_id FROM accepted
      WHERE device_id IS NOT NULL AND product_id IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
FROM b x JOIN b y ON x.device_id = y.device_id AND x.view_date = y.view_date
 AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

HOURLY_VIEW_ANOMALIES_SQL = "WITH" + _EVENTS + """,
v AS (SELECT product_id, view_date, view_hour AS hour, count(*) AS views FROM accepted
      WHERE product_id IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT a.product_id, a.view_date, a.hour, a.views,
             coalesce(sum(b.views), 0) AS s1, coalesce(sum(b.views * b.views), 0) AS s2
      FROM v a LEFT JOIN v b ON a.product_id = b.product_id AND a.hour = b.hour
       AND b.view_date BETWEEN a.view_date - 7 AND a.view_date - 1
      GROUP BY 1, 2, 3, 4)
SELECT product_id, view_date, CAST(hour AS INTEGER) AS hour, views, s1 / 7.0 AS baseline_mean,
       (7 * views - s1) / sqrt(7 * s2 - s1 * s1) AS z
FROM s WHERE 7 * s2 - s1 * s1 > 0 AND (7 * views - s1) / sqrt(7 * s2 - s1 * s1) > 3
"""

REJECTS_BY_CAUSE_SQL = "WITH" + _EVENTS + """
SELECT DATE '1970-01-01' + arrival_day AS arrival_date, reason,
       CASE WHEN reason = 'bad_json' THEN 'json'
            WHEN local_time IS NULL THEN 'absent_or_null'
            WHEN regexp_matches(local_time, '^\\s|\\s$') THEN 'padded'
            WHEN regexp_matches(local_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T') THEN 't_separator'
            WHEN regexp_matches(local_time,
                 '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.,][0-9]+$')
                 THEN 'fraction'
            WHEN regexp_matches(local_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN 'date_only'
            WHEN regexp_matches(local_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} 24:') THEN 'hour_24'
            WHEN regexp_matches(local_time,
                 '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN 'calendar'
            ELSE 'other' END AS cause,
       count(*) AS records
FROM events WHERE reason IS NOT NULL GROUP BY 1, 2, 3
"""

WAREHOUSE_COUNTRY_DAY_VIEWS_SQL = """
SELECT k.country_name, make_date(d.year, d.month, d.day) AS view_date, count(*) AS views
FROM wh_fact_day f
JOIN wh_date d ON f.date_id = d.id AND d.hour = 24
JOIN wh_country k ON f.country_id = k.id
GROUP BY 1, 2
"""

STREAM_HOURLY_VIEWS_SQL = "WITH" + _EVENTS + """
SELECT view_date, view_hour, product_id, count(*) AS views FROM accepted
WHERE product_id IS NOT NULL GROUP BY 1, 2, 3
"""

LIVE_TOP_PRODUCTS_SQL = "WITH" + _EVENTS + """,
c AS (SELECT view_date, product_id, count(*) AS views FROM accepted
      WHERE product_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY view_date
                                         ORDER BY views DESC, product_id) AS INTEGER) AS rank
      FROM c)
SELECT view_date, rank, product_id, views FROM r WHERE rank <= 10
"""

TRENDING_WINDOWS_SQL = "WITH" + _EVENTS + """,
w AS (SELECT product_id,
             make_timestamp(CAST((floor(epoch(kafka_ts) / 900) - k) * 900 AS BIGINT) * 1000000)
                 AS window_start
      FROM accepted, range(0, 4) t(k) WHERE product_id IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_id,
       count(*) AS views
FROM w GROUP BY 1, 2, 3
"""

LANDED_EVENTS_SQL = "WITH" + _EVENTS + """
SELECT kafka_partition, kafka_offset, id, device_id, product_id, store_id, current_url,
       referrer_url, user_agent, collection, view_date, view_hour
FROM accepted
"""

RAW_ARCHIVE_SQL = "WITH" + _EVENTS + """
SELECT DATE '1970-01-01' + arrival_day AS arrival_date, count(*) AS records,
       CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS bytes
FROM events GROUP BY 1
"""

DAILY_PRODUCT_VIEWS_SQL = "WITH" + _EVENTS + """
SELECT view_date, product_id, count(*) AS views FROM accepted GROUP BY 1, 2
"""

_ID = "('0x' || substr(md5({ns} || chr(31) || {key}), 1, 15))::BIGINT"

SURROGATE_KEYS_SQL = "WITH" + _EVENTS + """,
k AS (SELECT DISTINCT 'product' AS dimension, product_id AS natural_key FROM accepted
      UNION SELECT 'store', CAST(store_id AS VARCHAR) FROM accepted
      UNION SELECT 'referrer', referrer_host FROM accepted
      UNION SELECT 'country', a.domain || chr(31) || l.country
      FROM accepted a JOIN lookup l ON a.domain = l.domain)
SELECT dimension, natural_key, """ + _ID.format(ns="dimension", key="natural_key") + """ AS id
FROM k WHERE natural_key IS NOT NULL
"""

MISSING_DAY_HOURS_SQL = """
WITH days AS (SELECT DISTINCT year, month, day FROM wh_date)
SELECT d.year, d.month, d.day, CAST(h AS INTEGER) AS hour
FROM days d, range(0, 25) t(h)
WHERE NOT EXISTS (SELECT 1 FROM wh_date w WHERE w.year = d.year AND w.month = d.month
                  AND w.day = d.day AND w.hour = h)
"""

DUPLICATE_MEMBERS_SQL = """
WITH m AS (
    SELECT 'dim_product' AS table_name, id, product_id AS natural_key FROM wh_product
    WHERE product_id IS NOT NULL
    UNION ALL SELECT 'dim_store', id, CAST(store_id AS VARCHAR) FROM wh_store
    WHERE store_id IS NOT NULL
    UNION ALL SELECT 'dim_country', id, domain || '|' || country_name FROM wh_country
    UNION ALL SELECT 'dim_referrer_url', id, referrer_url FROM wh_referrer
    WHERE referrer_url IS NOT NULL
    UNION ALL SELECT 'dim_user_agent', id, os || '|' || browser FROM wh_user_agent
    UNION ALL SELECT 'dim_date', id, year || '|' || month || '|' || day || '|' || hour
    FROM wh_date
),
k AS (SELECT *, min(id) OVER (PARTITION BY table_name, natural_key) AS kept_id FROM m)
SELECT table_name, id AS dropped_id, natural_key, kept_id FROM k WHERE id <> kept_id
"""

STORED_PRODUCTS_SQL = """
SELECT id, product_id FROM wh_product
"""

APPENDED_PRODUCTS_SQL = "WITH" + _EVENTS + """,
new AS (SELECT product_id FROM accepted WHERE product_id IS NOT NULL
        EXCEPT SELECT product_id FROM wh_product)
SELECT id, product_id FROM wh_product
UNION ALL SELECT """ + _ID.format(ns="'product'", key="product_id") + """, product_id FROM new
"""

# Dimensions as a load leaves them: stored rows plus new members with their
# hash ids (dates: readable yyyyMMddHH ids, 25 members per new day).
_LOADED_DIMS = """,
new_stores AS (SELECT DISTINCT store_id FROM accepted WHERE store_id IS NOT NULL
               EXCEPT SELECT store_id FROM wh_store),
stores AS (SELECT id, store_id FROM wh_store
           UNION ALL SELECT """ + _ID.format(ns="'store'", key="CAST(store_id AS VARCHAR)") + """,
                            store_id FROM new_stores),
pairs AS (SELECT DISTINCT a.domain, l.country FROM accepted a JOIN lookup l ON a.domain = l.domain),
new_pairs AS (SELECT domain, country FROM pairs
              EXCEPT SELECT domain, country_name FROM wh_country),
countries AS (SELECT id, domain, country_name FROM wh_country
              UNION ALL SELECT """ + _ID.format(ns="'country'", key="domain || chr(31) || country") + """,
                               domain, country FROM new_pairs),
new_products AS (SELECT DISTINCT product_id FROM accepted WHERE product_id IS NOT NULL
                 EXCEPT SELECT product_id FROM wh_product),
products AS (SELECT id, product_id FROM wh_product
             UNION ALL SELECT """ + _ID.format(ns="'product'", key="product_id") + """,
                              product_id FROM new_products),
new_referrers AS (SELECT DISTINCT referrer_host FROM accepted WHERE referrer_host IS NOT NULL
                  EXCEPT SELECT referrer_url FROM wh_referrer),
referrers AS (SELECT id, referrer_url FROM wh_referrer
              UNION ALL SELECT """ + _ID.format(ns="'referrer'", key="referrer_host") + """,
                               referrer_host FROM new_referrers),
new_days AS (SELECT DISTINCT year(view_date) AS y, month(view_date) AS m, day(view_date) AS d
             FROM accepted
             EXCEPT SELECT year, month, day FROM wh_date),
dates AS (SELECT id, year, month, day, hour FROM wh_date
          UNION ALL SELECT CAST(y * 1000000 + m * 10000 + d * 100 + 24 AS BIGINT), y, m, d, 24
          FROM new_days)"""

FACT_COUNTRY_STORE_SQL = "WITH" + _EVENTS + _LOADED_DIMS + """
SELECT a.kafka_partition, a.kafka_offset, a.store_id, s.id AS store_key, a.domain,
       l.country AS country_name, c.id AS country_key
FROM accepted a
LEFT JOIN lookup l ON a.domain = l.domain
LEFT JOIN stores s ON a.store_id = s.store_id
LEFT JOIN countries c ON a.domain = c.domain AND l.country = c.country_name
"""

FACT_DAILY_SQL = "WITH" + _EVENTS + _LOADED_DIMS + """
SELECT a.kafka_partition, a.kafka_offset, l.country AS country_name, c.id AS country_key,
       a.product_id, p.id AS product_key, a.referrer_host, r.id AS referrer_key, a.view_date,
       d.id AS date_key
FROM accepted a
LEFT JOIN lookup l ON a.domain = l.domain
LEFT JOIN countries c ON a.domain = c.domain AND l.country = c.country_name
LEFT JOIN products p ON a.product_id = p.product_id
LEFT JOIN referrers r ON a.referrer_host = r.referrer_url
LEFT JOIN dates d ON d.year = year(a.view_date) AND d.month = month(a.view_date)
 AND d.day = day(a.view_date) AND d.hour = 24
"""

BACKFILL_DAILY_SQL = """
SELECT view_date, count(DISTINCT (kafka_partition, kafka_offset)) AS views, count(*) AS country_rows
FROM (""" + FACT_DAILY_SQL + """) GROUP BY view_date
"""

REPROCESSED_VIEWS_SQL = "WITH" + _EVENTS + """,
hosts AS (
    SELECT view_date, domain, lower(regexp_replace(regexp_replace(current_host, '[?#].*$', '', 's'),
                                                   '(\\.|:[0-9]+)+$', '')) AS host
    FROM accepted
),
found AS (
    SELECT view_date, domain, 1 AS before, 0 AS after FROM hosts
    UNION ALL
    SELECT view_date, CASE WHEN strpos(host, '.') = 0 THEN host ELSE regexp_extract(host, '[^.]*$') END, 0, 1 FROM hosts
)
SELECT f.view_date, l.country AS country_name, CAST(sum(before) AS BIGINT) AS views_before,
       CAST(sum(after) AS BIGINT) AS views_after
FROM found f LEFT JOIN (SELECT DISTINCT domain, country FROM lookup) l ON f.domain = l.domain
GROUP BY ALL
"""

ERASED_RECORDS_SQL = "WITH" + _EVENTS + """,
address AS (
    SELECT email_address FROM events WHERE email_address <> '' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
devices AS (
    SELECT DISTINCT device_id FROM events
    WHERE device_id <> '' AND email_address IN (SELECT email_address FROM address)
),
listed AS (SELECT email_address AS text FROM address UNION SELECT device_id FROM devices)
SELECT DISTINCT kafka_partition, kafka_offset, DATE '1970-01-01' + arrival_day AS arrival_date
FROM events e
WHERE email_address IN (SELECT email_address FROM address) OR device_id IN (SELECT device_id FROM devices)
   OR NOT is_object AND EXISTS (SELECT 1 FROM listed l WHERE contains(e.value, l.text))
"""

PAYLOAD_FORMS_SQL = "WITH" + _EVENTS + """,
f AS (SELECT j, unnest(['id', 'time_stamp', 'ip', 'user_agent', 'resolution', 'device_id',
                        'api_version', 'store_id', 'local_time', 'show_recommendation',
                        'current_url', 'referrer_url', 'email_address', 'collection',
                        'product_id', 'option', 'email']) AS field
      FROM events WHERE is_object)
SELECT field,
       CASE json_type(j, '$.' || field)
            WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object'
            ELSE CASE WHEN json_type(j, '$.' || field) IS NULL THEN 'absent' ELSE 'number' END
       END AS form,
       count(*) AS records
FROM f GROUP BY 1, 2
"""

DECODED_EVENTS_WITH_OPTIONS_SQL = "WITH" + _EVENTS + """
SELECT kafka_partition, kafka_offset, id, time_stamp, ip, user_agent,
       json_extract_string(j, '$.resolution') AS resolution, device_id,
       json_extract_string(j, '$.api_version') AS api_version, store_id, local_time,
       json_extract_string(j, '$.show_recommendation') AS show_recommendation,
       current_url, referrer_url, email_address, collection, product_id,
       CASE WHEN json_type(j, '$.option') = 'ARRAY' THEN
            from_json(json_extract(j, '$.option'),
                      '[{"option_label":"VARCHAR","option_id":"VARCHAR","value_label":"VARCHAR","value_id":"VARCHAR"}]')
       END AS option
FROM events WHERE is_object
"""

_DIM_CHECKS = [
    ("wh_product", "product_id IS NULL", "product_id"),
    ("wh_store", "store_id IS NULL", "store_id"),
    ("wh_country", "domain IS NULL OR country_name IS NULL", "domain, country_name"),
    ("wh_referrer", "referrer_url IS NULL", "referrer_url"),
    ("wh_user_agent", "os IS NULL OR browser IS NULL", "os, browser"),
    ("wh_date", "year IS NULL OR month IS NULL OR day IS NULL OR hour IS NULL",
     "year, month, day, hour"),
]
_FACT_CHECKS = [
    ("wh_fact_hour", "product_id", "wh_product"), ("wh_fact_hour", "user_agent_id", "wh_user_agent"),
    ("wh_fact_hour", "date_id", "wh_date"),
    ("wh_fact_day", "country_id", "wh_country"), ("wh_fact_day", "product_id", "wh_product"),
    ("wh_fact_day", "referrer_url_id", "wh_referrer"), ("wh_fact_day", "date_id", "wh_date"),
    ("wh_fact_country", "store_id", "wh_store"), ("wh_fact_country", "country_id", "wh_country"),
]
WAREHOUSE_INTEGRITY_SQL = "\nUNION ALL\n".join(
    [f"""SELECT '{t}' AS table_name, 'duplicate_keys' AS check_name,
       (SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) AS issues
UNION ALL SELECT '{t}', 'null_members', (SELECT count(*) FROM {t} WHERE {n})"""
     for t, n, k in _DIM_CHECKS]
    + [f"""SELECT '{f}', 'orphan_{c}',
       (SELECT count(*) FROM {f} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {d}))
UNION ALL SELECT '{f}', 'null_{c}', (SELECT count(*) FROM {f} WHERE {c} IS NULL)"""
       for f, c, d in _FACT_CHECKS]
    + ["""SELECT 'wh_date', 'incomplete_days',
       (SELECT count(*) FROM (SELECT year, month, day FROM wh_date GROUP BY 1, 2, 3
                              HAVING count(DISTINCT CASE WHEN hour BETWEEN 0 AND 24
                                                         THEN hour END) < 25))"""])


def _agent_case(rules, column: str) -> str:
    """The family rules of :mod:`viewstar.functions.agents` as a DuckDB CASE."""
    def test(s: str) -> str:
        lit = s[1:] if s.startswith("^") else s
        lit = lit.replace("'", "''")
        return (f"starts_with({column}, '{lit}')" if s.startswith("^")
                else f"contains({column}, '{lit}')")

    arms = []
    for family, condition in rules:
        cond = " AND ".join("(" + " OR ".join(test(s) for s in group) + ")"
                            for group in condition)
        arms.append(f"WHEN {cond} THEN '{family}'")
    return "CASE " + " ".join(arms) + " ELSE 'Other' END"


def _labels_sql() -> str:
    from viewstar.functions.agents import BOT_NAME_PATTERN, BROWSER_RULES, OS_RULES
    bot = f"regexp_extract(user_agent, '{BOT_NAME_PATTERN}', 1)"
    browser = (f"CASE WHEN user_agent IS NULL OR user_agent = '' THEN 'Other' "
               f"WHEN {bot} <> '' THEN {bot} ELSE {_agent_case(BROWSER_RULES, 'user_agent')} END")
    os_ = (f"CASE WHEN user_agent IS NULL OR user_agent = '' THEN 'Other' "
           f"ELSE {_agent_case(OS_RULES, 'user_agent')} END")
    return f""",
labelled AS (SELECT *, {browser} AS browser, {os_} AS os FROM accepted)"""


_LABELS = _labels_sql()

AGENT_FAMILIES_SQL = "WITH" + _EVENTS + _LABELS + """
SELECT DISTINCT user_agent, browser, os FROM labelled
"""

NEW_AGENT_PAIRS_SQL = "WITH" + _EVENTS + _LABELS + """
SELECT os, browser FROM labelled EXCEPT SELECT os, browser FROM wh_user_agent
"""

BROWSER_OS_HOURLY_SQL = "WITH" + _EVENTS + _LABELS + """
SELECT view_date, view_hour, browser, os, count(*) AS views FROM labelled GROUP BY 1, 2, 3, 4
"""

STREAMED_EVENTS_SQL = "WITH" + _EVENTS + _LABELS + """
SELECT kafka_partition, kafka_offset, id, product_id, store_id, view_date, view_hour,
       referrer_host, domain, browser, os
FROM labelled
"""

DISTINCT_RECORDS_SQL = """
SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', kafka_ts) AS kafka_ts, value
FROM view_records
"""

_HOURLY_DIMS = _LABELS + """,
new_agents AS (SELECT DISTINCT os, browser FROM labelled
               EXCEPT SELECT os, browser FROM wh_user_agent),
agents AS (SELECT id, os, browser FROM wh_user_agent
           UNION ALL SELECT """ + _ID.format(ns="'user_agent'", key="os || chr(31) || browser") + """,
                            os, browser FROM new_agents),
all_dates AS (SELECT id, year, month, day, hour FROM wh_date
              UNION ALL SELECT CAST(y * 1000000 + m * 10000 + d * 100 + h AS BIGINT), y, m, d, h
              FROM new_days, range(0, 25) t(h)),
hourly AS (SELECT a.kafka_partition, a.kafka_offset, a.product_id, p.id AS product_key,
                  g.id AS user_agent_key, CAST(year(a.view_date) AS INTEGER) AS year,
                  CAST(month(a.view_date) AS INTEGER) AS month,
                  CAST(day(a.view_date) AS INTEGER) AS day, a.view_hour AS hour, d.id AS date_key
           FROM labelled a
           LEFT JOIN products p ON a.product_id = p.product_id
           LEFT JOIN agents g ON a.os = g.os AND a.browser = g.browser
           LEFT JOIN all_dates d ON d.year = year(a.view_date) AND d.month = month(a.view_date)
            AND d.day = day(a.view_date) AND d.hour = a.view_hour)"""

FACT_HOURLY_SQL = "WITH" + _EVENTS + _LOADED_DIMS + _HOURLY_DIMS + """
SELECT * FROM hourly
"""

LOAD_COUNTS_SQL = "WITH" + _EVENTS + _LOADED_DIMS + _HOURLY_DIMS + """
SELECT 'dim_product' AS table_name, count(*) AS rows_appended FROM new_products
UNION ALL SELECT 'dim_store', count(*) FROM new_stores
UNION ALL SELECT 'dim_country', count(*) FROM new_pairs
UNION ALL SELECT 'dim_referrer_url', count(*) FROM new_referrers
UNION ALL SELECT 'dim_user_agent', count(*) FROM new_agents
UNION ALL SELECT 'dim_date', 25 * count(*) FROM new_days
UNION ALL SELECT 'fact_each_country', count(*)
    FROM accepted a LEFT JOIN lookup l ON a.domain = l.domain
    LEFT JOIN stores s ON a.store_id = s.store_id
    LEFT JOIN countries c ON a.domain = c.domain AND l.country = c.country_name
UNION ALL SELECT 'fact_every_hour', count(*) FROM hourly
UNION ALL SELECT 'fact_every_day', count(*)
    FROM accepted a LEFT JOIN lookup l ON a.domain = l.domain
    LEFT JOIN countries c ON a.domain = c.domain AND l.country = c.country_name
    LEFT JOIN products p ON a.product_id = p.product_id
    LEFT JOIN referrers r ON a.referrer_host = r.referrer_url
    LEFT JOIN dates d ON d.year = year(a.view_date) AND d.month = month(a.view_date)
     AND d.day = day(a.view_date) AND d.hour = 24
"""

COMPACTED_FACT_COUNTS_SQL = """
SELECT 'fact_each_country' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM wh_fact_country
UNION ALL SELECT 'fact_every_hour', count(*), count(*) FROM wh_fact_hour
UNION ALL SELECT 'fact_every_day', count(*), count(*) FROM wh_fact_day
"""

LANDED_OFFSET_RANGES_SQL = """
WITH k AS (SELECT DISTINCT kafka_partition AS p, kafka_offset AS o FROM view_records),
r AS (SELECT p, min(o) AS lo, max(o) AS hi, count(*) AS n
      FROM (SELECT p, o, o - row_number() OVER (PARTITION BY p ORDER BY o) AS run FROM k) GROUP BY p, run)
SELECT p AS kafka_partition, lo AS first_offset, hi AS last_offset, n AS records,
       lo - lag(hi) OVER (PARTITION BY p ORDER BY lo) - 1 AS missing_before
FROM r
"""

_PLACEMENT = """
CASE WHEN strpos(string_split(current_url, '#')[1], '?') > 0 THEN
    list_filter(string_split(regexp_replace(string_split(current_url, '#')[1], '^[^?]*[?]', ''), '&'),
                lambda x: string_split(x, '=')[1] = '{0}')[1][length('{0}') + 2:] END"""

CAMPAIGN_VIEWS_SQL = "WITH" + _EVENTS + """,
p AS (SELECT view_date, device_id, """ + _PLACEMENT.format("itm_source") + """ AS itm_source,
             """ + _PLACEMENT.format("itm_medium") + """ AS itm_medium FROM accepted),
t AS (SELECT view_date AS d, count(*) AS n FROM accepted GROUP BY 1)
SELECT view_date, itm_source, itm_medium, count(*) AS views, count(DISTINCT device_id) AS devices,
       count(*) / any_value(n) AS share
FROM p JOIN t ON view_date = d GROUP BY 1, 2, 3
"""

STORE_SHARE_CHANGE_SQL = "WITH" + _EVENTS + """,
v AS (SELECT country, store_id, CAST(date_trunc('week', view_date) AS DATE) AS w, count(*) AS n
      FROM accepted JOIN lookup USING (domain) GROUP BY 1, 2, 3),
c AS (SELECT country, w, sum(n) AS n FROM v GROUP BY 1, 2),
weeks AS (SELECT a.country, a.w, a.n AS now_all, b.n AS prev_all
          FROM c a JOIN c b ON a.country = b.country AND a.w = b.w + 7),
s AS (SELECT DISTINCT country, store_id FROM v WHERE store_id IS NOT NULL)
SELECT s.country AS country_name, s.store_id, weeks.w AS week_start, coalesce(a.n, 0) AS views,
       coalesce(b.n, 0) AS prev_views, coalesce(a.n, 0) / now_all AS share, coalesce(b.n, 0) / prev_all AS prev_share,
       coalesce(a.n, 0) / now_all - coalesce(b.n, 0) / prev_all AS change
FROM s JOIN weeks ON s.country = weeks.country
LEFT JOIN v a ON a.country = s.country AND a.store_id = s.store_id AND a.w = weeks.w
LEFT JOIN v b ON b.country = s.country AND b.store_id = s.store_id AND b.w = weeks.w - 7
WHERE a.n IS NOT NULL OR b.n IS NOT NULL
"""

RETENTION_COHORTS_SQL = "WITH" + _EVENTS + """,
f AS (SELECT device_id, min(view_date) AS cohort_date FROM accepted WHERE device_id IS NOT NULL GROUP BY 1),
n AS (SELECT cohort_date, count(*) AS devices FROM f GROUP BY 1)
SELECT f.cohort_date, CAST(view_date - f.cohort_date AS INTEGER) AS days_later, any_value(devices) AS devices,
       count(DISTINCT a.device_id) AS returning, count(DISTINCT a.device_id) / any_value(devices) AS rate
FROM accepted a JOIN f ON a.device_id = f.device_id JOIN n ON n.cohort_date = f.cohort_date GROUP BY 1, 2
"""

REFERRER_SESSIONS_SQL = "WITH" + _EVENTS + """,
v AS (SELECT device_id, time_stamp AS ts, referrer_host, product_id,
             row_number() OVER (PARTITION BY device_id ORDER BY time_stamp, kafka_ts, kafka_partition, kafka_offset) AS i,
             time_stamp - lag(time_stamp) OVER (PARTITION BY device_id ORDER BY time_stamp) AS gap
      FROM accepted WHERE device_id IS NOT NULL AND time_stamp BETWEEN 0 AND 253402300799),
s AS (SELECT *, count(*) FILTER (gap IS NULL OR gap > 1800) OVER (PARTITION BY device_id ORDER BY ts) AS session FROM v),
e AS (SELECT device_id, session, min(ts) AS start, count(*) AS n, min(i) AS i FROM s GROUP BY 1, 2),
h AS (SELECT e.device_id, e.session, e.start, e.n, s.referrer_host AS entry_host
      FROM e JOIN s ON e.device_id = s.device_id AND e.i = s.i)
SELECT DATE '1970-01-01' + CAST(floor(start / 86400) AS INTEGER) AS session_date, entry_host,
       count(DISTINCT (h.device_id, h.session)) AS sessions, count(*) AS views,
       count(*) FILTER (h.n = 1) AS single_view_sessions, count(DISTINCT product_id) AS products,
       count(*) / count(DISTINCT (h.device_id, h.session)) AS avg_views
FROM h JOIN s ON h.device_id = s.device_id AND h.session = s.session GROUP BY 1, 2
"""

PERIOD_TOP_PRODUCTS_SQL = "WITH" + _EVENTS + """,
days AS (
    SELECT p.product_id, try_cast(concat_ws('-', d.year, d.month, d.day) AS DATE) AS day
    FROM wh_fact_hour f JOIN wh_date d ON f.date_id = d.id JOIN wh_product p ON f.product_id = p.id
    UNION ALL SELECT product_id, view_date FROM accepted
),
counts AS (
    SELECT product_id, count(*) AS views FROM days
    WHERE product_id IS NOT NULL AND day BETWEEN DATE '2024-05-20' AND DATE '2024-06-09' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY views DESC, product_id) AS INTEGER) AS rank, product_id, views
FROM counts ORDER BY views DESC, product_id LIMIT 10
"""

RECOMMENDATION_FOLLOW_UPS_SQL = "WITH" + _EVENTS + """,
v AS (
    SELECT kafka_partition, kafka_offset, device_id, time_stamp AS ts, product_id, collection,
           coalesce(""" + _PLACEMENT.format("itm_source") + """ = 'recommendation', false) AS led
    FROM accepted WHERE device_id IS NOT NULL AND time_stamp IS NOT NULL
),
s AS (SELECT * FROM v WHERE collection = 'product_detail_recommendation_visible'),
pairs AS (
    SELECT s.product_id, s.kafka_partition AS sp, s.kafka_offset AS so, v.kafka_partition AS vp, v.kafka_offset AS vo, v.led
    FROM s JOIN v ON s.device_id = v.device_id AND v.ts - s.ts BETWEEN 1 AND 1800
    WHERE v.product_id IS NOT NULL AND v.product_id IS DISTINCT FROM s.product_id
),
f AS (SELECT product_id, count(DISTINCT (sp, so)) AS followed, count(DISTINCT (vp, vo)) AS follow_up_views,
             count(DISTINCT (vp, vo)) FILTER (led) AS recommended_views FROM pairs GROUP BY 1),
n AS (SELECT product_id, count(*) AS showings FROM s GROUP BY 1)
SELECT n.product_id, showings, coalesce(followed, 0) AS followed, coalesce(follow_up_views, 0) AS follow_up_views,
       coalesce(recommended_views, 0) AS recommended_views, coalesce(followed, 0) / showings AS rate
FROM n LEFT JOIN f ON n.product_id IS NOT DISTINCT FROM f.product_id
"""
