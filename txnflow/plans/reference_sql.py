"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state directly.

Each constant reads the tables as views named like the tables (``txn_messages``,
``txn_history``, ``ledger_rows``, ``group_offsets``). Tests run them in DuckDB over the same
Parquet files and compare with the Spark jobs. Timestamps are UTC.
"""

# Distinct topic messages, decoded with the same type rules as the Spark decoder.
_DECODED = r"""
msg AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM txn_messages),
obj AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_obj
  FROM msg
),
typed AS (
  SELECT *, CASE WHEN is_obj THEN
      coalesce(json_type(value, '$.transactionId'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(value, '$.productId'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(value, '$.productName'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(value, '$.productCategory'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(value, '$.productBrand'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(value, '$.currency'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(value, '$.customerId'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(value, '$.transactionDate'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(value, '$.paymentMethod'), 'NULL') IN ('VARCHAR', 'NULL')
      AND coalesce(json_type(value, '$.productPrice'), 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
      AND coalesce(json_type(value, '$.totalAmount'), 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')
      AND (coalesce(json_type(value, '$.productQuantity'), 'NULL') = 'NULL'
           OR (json_type(value, '$.productQuantity') IN ('UBIGINT', 'BIGINT')
               AND json_extract(value, '$.productQuantity')::HUGEINT BETWEEN -2147483648 AND 2147483647))
    ELSE false END AS ok
  FROM obj
),
decoded AS (
  SELECT topic, partition, "offset", key, msg_ts, value,
    CASE WHEN ok THEN json_extract_string(value, '$.transactionId') END AS transactionId,
    CASE WHEN ok THEN json_extract_string(value, '$.productId') END AS productId,
    CASE WHEN ok THEN json_extract_string(value, '$.productName') END AS productName,
    CASE WHEN ok THEN json_extract_string(value, '$.productCategory') END AS productCategory,
    CASE WHEN ok THEN json_extract(value, '$.productPrice')::DOUBLE END AS productPrice,
    CASE WHEN ok THEN json_extract(value, '$.productQuantity')::INTEGER END AS productQuantity,
    CASE WHEN ok THEN json_extract_string(value, '$.productBrand') END AS productBrand,
    CASE WHEN ok THEN json_extract_string(value, '$.currency') END AS currency,
    CASE WHEN ok THEN json_extract_string(value, '$.customerId') END AS customerId,
    CASE WHEN ok THEN json_extract_string(value, '$.transactionDate') END AS transactionDate,
    CASE WHEN ok THEN json_extract_string(value, '$.paymentMethod') END AS paymentMethod,
    CASE WHEN ok THEN json_extract(value, '$.totalAmount')::DOUBLE END AS totalAmount,
    NOT ok AS malformed, is_obj
  FROM typed
),
kept AS (
  SELECT *,
    CASE WHEN regexp_full_match(transactionDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}')
         THEN TRY_CAST(replace(transactionDate, 'T', ' ') AS TIMESTAMP) END AS event_time,
    CASE WHEN abs(totalAmount) < 1e17 AND abs(round(TRY_CAST(totalAmount::VARCHAR AS DECIMAL(38, 20)), 2)) < 100000000
         THEN round(TRY_CAST(totalAmount::VARCHAR AS DECIMAL(38, 20)), 2) END AS cents,
    CASE WHEN abs(productPrice) < 1e17 AND abs(round(TRY_CAST(productPrice::VARCHAR AS DECIMAL(38, 20)), 2)) < 100000000
         THEN round(TRY_CAST(productPrice::VARCHAR AS DECIMAL(38, 20)), 2) END AS price_cents
  FROM decoded WHERE NOT malformed
)
"""

READ_TOPIC_EARLIEST_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, partition, "offset", msg_ts
FROM txn_messages
"""

DEDUPE_TOPIC_EXPORT_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") key, value, topic, partition, "offset", msg_ts
FROM txn_messages
"""

_LATEST_COMMITS = """
commits AS (
  SELECT group_id, topic, partition, committed_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, partition
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM group_offsets) WHERE rn = 1
)
"""

READ_TOPIC_FROM_COMMITTED_SQL = f"""
WITH {_LATEST_COMMITS},
msg AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM txn_messages)
SELECT m.key, m.value, m.partition, m."offset", m.msg_ts
FROM msg m JOIN commits c ON c.group_id = 'ingest-ledger' AND c.topic = m.topic AND c.partition = m.partition
WHERE m."offset" >= c.committed_offset
"""

CONSUMER_LAG_BY_PARTITION_SQL = f"""
WITH {_LATEST_COMMITS},
msg AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset" FROM txn_messages),
parts AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM msg GROUP BY ALL),
groups AS (SELECT DISTINCT group_id FROM group_offsets)
SELECT g.group_id, p.partition, c.committed_offset, p.end_offset,
  (SELECT count(*) FROM msg m WHERE m.topic = p.topic AND m.partition = p.partition
     AND (c.committed_offset IS NULL OR m."offset" >= c.committed_offset)) AS lag
FROM groups g CROSS JOIN parts p
LEFT JOIN commits c ON c.group_id = g.group_id AND c.topic = p.topic AND c.partition = p.partition
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT DISTINCT partition, "offset" FROM txn_messages),
n AS (SELECT partition, "offset", lead("offset") OVER (PARTITION BY partition ORDER BY "offset") AS nxt FROM o)
SELECT partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

TOPIC_THROUGHPUT_BY_HOUR_SQL = """
WITH msg AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM txn_messages)
SELECT partition, date_trunc('hour', msg_ts) AS hour, count(*) AS messages,
  count(*) FILTER (WHERE value IS NULL) AS null_values, coalesce(sum(strlen(value)), 0) AS value_bytes
FROM msg GROUP BY ALL
"""

FORMAT_TRANSACTION_TIME_SQL = """
SELECT transactionId, strftime(transactionDatetime, '%Y-%m-%dT%H:%M:%S.%f') AS transactionDate
FROM ledger_rows
"""

BACKFILL_CATEGORY_WINDOWS_SQL = """
WITH h AS (SELECT DISTINCT * FROM txn_history WHERE transaction_date IS NOT NULL)
SELECT time_bucket(INTERVAL 5 MINUTE, transaction_date) AS event_hour, product_category AS productCategory,
  count(transaction_id) AS num_orders,
  sum(CASE WHEN abs(total_amount) < 1e17
               AND abs(round(TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 20)), 2)) < 100000000
           THEN round(TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 20)), 2) END)::DOUBLE AS total_amount
FROM h GROUP BY ALL
"""

DECODE_TRANSACTIONS_SQL = f"""
WITH {_DECODED}
SELECT partition, "offset", transactionId, productId, productName, productCategory, productPrice,
  productQuantity, productBrand, currency, customerId, transactionDate, paymentMethod, totalAmount, malformed
FROM decoded
"""

SALES_BY_CATEGORY_WINDOW_SQL = f"""
WITH {_DECODED}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS event_hour, productCategory,
  count(transactionId) AS num_orders, sum(cents)::DOUBLE AS total_amount
FROM kept WHERE event_time IS NOT NULL GROUP BY ALL
"""

SALES_BY_WINDOW_SQL = f"""
WITH {_DECODED}
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS event_hour,
  count(transactionId) AS num_orders, sum(cents)::DOUBLE AS total_amount
FROM kept WHERE event_time IS NOT NULL GROUP BY ALL
"""

DAILY_SALES_BY_CATEGORY_SQL = f"""
WITH {_DECODED}
SELECT event_time::DATE AS day, productCategory,
  count(transactionId) AS num_orders, sum(cents)::DOUBLE AS total_amount
FROM kept WHERE event_time IS NOT NULL GROUP BY ALL
"""

CUSTOMER_ORDER_TOTALS_SQL = f"""
WITH {_DECODED}
SELECT customerId, count(transactionId) AS orders, sum(cents)::DOUBLE AS revenue,
  min(event_time) AS first_time, max(event_time) AS last_time
FROM kept WHERE event_time IS NOT NULL GROUP BY ALL
"""

KEY_MISMATCH_REPORT_SQL = f"""
WITH {_DECODED}
SELECT partition, "offset", key, transactionId,
  CASE WHEN key IS NULL THEN 'null_key' WHEN transactionId IS NULL THEN 'null_id' ELSE 'different' END AS kind
FROM decoded WHERE NOT malformed AND (key IS NULL OR transactionId IS NULL OR key <> transactionId)
"""

AUDIT_LINE_TOTALS_SQL = f"""
WITH {_DECODED}
SELECT partition, "offset", transactionId, productPrice, productQuantity, totalAmount,
  productPrice * productQuantity AS expected_total, totalAmount - productPrice * productQuantity AS difference
FROM decoded
WHERE NOT malformed AND productPrice IS NOT NULL AND productQuantity IS NOT NULL AND totalAmount IS NOT NULL
  AND abs(totalAmount - productPrice * productQuantity) > 0.005
"""

# Per-record watermark over kept messages in arrival order (window end <= earlier max - 15 s).
_FLAGGED = """
flagged AS (
  SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
    max(event_time) OVER (ORDER BY msg_ts, partition, "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before,
    max(event_time) OVER () AS max_all
  FROM kept WHERE event_time IS NOT NULL
),
marked AS (
  SELECT *, coalesce(window_start + INTERVAL 5 MINUTE <= max_before - INTERVAL 15 SECOND, false) AS late,
    window_start + INTERVAL 5 MINUTE <= max_all - INTERVAL 15 SECOND AS finished
  FROM flagged
)
"""

AGGREGATE_SALES_WINDOWS_SQL = f"""
WITH {_DECODED}, {_FLAGGED}
SELECT window_start AS event_hour, productCategory, count(transactionId) AS num_orders,
  sum(cents)::DOUBLE AS total_amount
FROM marked WHERE NOT late AND finished GROUP BY ALL
"""

SALES_BY_WINDOW_STREAM_SQL = f"""
WITH {_DECODED}, {_FLAGGED}
SELECT window_start AS event_hour, count(transactionId) AS num_orders, sum(cents)::DOUBLE AS total_amount
FROM marked WHERE NOT late AND finished GROUP BY ALL
"""

OPEN_WINDOWS_AT_END_SQL = f"""
WITH {_DECODED}, {_FLAGGED}
SELECT window_start AS event_hour, productCategory, count(transactionId) AS num_orders,
  sum(cents)::DOUBLE AS total_amount
FROM marked WHERE NOT late AND NOT finished GROUP BY ALL
"""

LATE_DROPPED_ROWS_SQL = f"""
WITH {_DECODED}, {_FLAGGED}
SELECT partition, "offset", transactionId, event_time, window_start, max_before - INTERVAL 15 SECOND AS watermark
FROM marked WHERE late
"""

LATE_ROWS_BY_WINDOW_SQL = f"""
WITH {_DECODED}, {_FLAGGED}
SELECT window_start AS event_hour, productCategory, count(transactionId) AS late_orders,
  sum(cents)::DOUBLE AS late_amount
FROM marked WHERE late GROUP BY ALL
"""

PARSE_TRANSACTION_TIME_SQL = f"""
WITH {_DECODED}
SELECT partition, "offset", transactionDate, event_time AS transaction_time
FROM kept WHERE transactionDate IS NOT NULL
"""

# Reason of the strict decode, the first that applies.
_STRICT = """
strict AS (
  SELECT d.*, CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN NOT is_obj THEN 'not_object'
      WHEN NOT list_has_all(json_keys(CASE WHEN is_obj THEN value END), ['transactionId', 'productId', 'productName', 'productCategory',
          'productPrice', 'productQuantity', 'productBrand', 'currency', 'customerId', 'transactionDate',
          'paymentMethod', 'totalAmount']) THEN 'missing_key'
      WHEN malformed THEN 'wrong_type'
    END AS reason
  FROM decoded d
)
"""

QUARANTINE_REJECTED_MESSAGES_SQL = f"""
WITH {_DECODED}, {_STRICT}
SELECT partition, "offset", key, value, reason FROM strict WHERE reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = f"""
WITH {_DECODED}, {_STRICT}
SELECT reason, count(*) AS messages FROM strict WHERE reason IS NOT NULL GROUP BY ALL
"""

DECODE_TRANSACTIONS_STRICT_SQL = f"""
WITH {_DECODED}, {_STRICT}
SELECT partition, "offset", transactionId, productId, productName, productCategory, productPrice,
  productQuantity, productBrand, currency, customerId, transactionDate, paymentMethod, totalAmount
FROM strict WHERE reason IS NULL
"""

ROUND_MONEY_TO_CENTS_SQL = f"""
WITH {_DECODED}
SELECT partition, "offset", price_cents::DECIMAL(10, 2) AS productPrice, cents::DECIMAL(10, 2) AS totalAmount,
  (productPrice IS NOT NULL AND price_cents IS NULL) OR (totalAmount IS NOT NULL AND cents IS NULL) AS overflow
FROM kept
"""

DUPLICATE_MESSAGES_REPORT_SQL = f"""
WITH {_DECODED}
SELECT transactionId, count(*) AS messages,
  count(DISTINCT row(transactionId, productId, productName, productCategory, productPrice, productQuantity,
                     productBrand, currency, customerId, transactionDate, paymentMethod, totalAmount)) AS versions,
  min(msg_ts) AS first_msg_ts, max(msg_ts) AS last_msg_ts
FROM decoded WHERE NOT malformed AND transactionId IS NOT NULL
GROUP BY transactionId HAVING count(*) >= 2
"""

CATEGORY_SPELLING_VARIANTS_SQL = f"""
WITH {_DECODED},
spellings AS (
  SELECT productCategory AS spelling, lower(regexp_replace(productCategory, '^\\s+|\\s+$', '', 'g')) AS normalized,
    count(*) AS messages
  FROM decoded WHERE NOT malformed AND productCategory IS NOT NULL GROUP BY ALL
)
SELECT spelling, normalized, messages FROM spellings
QUALIFY count(*) OVER (PARTITION BY normalized) >= 2
"""

_MERGED_LEDGER = """
candidates AS (
  SELECT transactionId, productId, productName, productCategory, price_cents::DECIMAL(10, 2) AS productPrice,
    productQuantity, productBrand, currency, customerId, timezone('UTC', event_time) AS transactionDatetime,
    paymentMethod, cents::DECIMAL(10, 2) AS totalAmount
  FROM kept
  WHERE transactionId IS NOT NULL
    AND NOT ((productPrice IS NOT NULL AND price_cents IS NULL) OR (totalAmount IS NOT NULL AND cents IS NULL))
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY msg_ts, partition, "offset") = 1
),
merged AS (
  SELECT * FROM ledger_rows
  UNION ALL
  SELECT * FROM candidates c WHERE NOT EXISTS (SELECT 1 FROM ledger_rows l WHERE l.transactionId = c.transactionId)
)
"""

MERGE_LEDGER_SQL = f"""
WITH {_DECODED}, {_MERGED_LEDGER}
SELECT * FROM merged
"""

LEDGER_DAILY_REVENUE_BY_CURRENCY_SQL = f"""
WITH {_DECODED}, {_MERGED_LEDGER}
SELECT timezone('UTC', transactionDatetime)::DATE AS day, currency, count(*) AS orders,
  sum(totalAmount)::DECIMAL(20, 2) AS revenue
FROM merged WHERE transactionDatetime IS NOT NULL GROUP BY ALL
"""


def _window_by(field: str, bucket: str = "INTERVAL 5 MINUTE") -> str:
    return f"""
WITH {_DECODED}
SELECT time_bucket({bucket}, event_time) AS event_hour, {field},
  count(transactionId) AS num_orders, sum(cents)::DOUBLE AS total_amount
FROM kept WHERE event_time IS NOT NULL GROUP BY ALL
"""


SALES_BY_PRODUCT_WINDOW_SQL = _window_by("productId")
SALES_BY_CURRENCY_WINDOW_SQL = _window_by("currency")
SALES_BY_PAYMENT_METHOD_WINDOW_SQL = _window_by("paymentMethod")
SALES_BY_BRAND_WINDOW_SQL = _window_by("productBrand")
HOURLY_SALES_BY_CATEGORY_SQL = _window_by("productCategory", "INTERVAL 1 HOUR")

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH {_DECODED},
totals AS (
  SELECT customerId, count(transactionId) AS orders, sum(cents)::DOUBLE AS revenue
  FROM kept WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY revenue DESC, customerId))::INTEGER AS rank, customerId, orders, revenue
FROM totals WHERE customerId IS NOT NULL AND revenue IS NOT NULL
ORDER BY revenue DESC, customerId LIMIT 100
"""

OUT_OF_ORDER_ROWS_BY_PARTITION_SQL = f"""
WITH {_DECODED},
ordered AS (
  SELECT partition, event_time,
    max(event_time) OVER (PARTITION BY partition ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM kept WHERE event_time IS NOT NULL
)
SELECT partition, count(*) AS messages, count(*) FILTER (WHERE event_time < max_before) AS out_of_order,
  max((epoch_us(max_before) - epoch_us(event_time)) / 1e6) FILTER (WHERE event_time < max_before) AS max_lag_seconds
FROM ordered GROUP BY partition
"""

DOMAIN_RULE_VIOLATIONS_SQL = f"""
WITH {_DECODED},
d AS (SELECT * FROM decoded WHERE NOT malformed)
SELECT partition, "offset", 'quantity' AS rule, transactionId FROM d
  WHERE productQuantity NOT BETWEEN 1 AND 10
UNION ALL
SELECT partition, "offset", 'price', transactionId FROM d
  WHERE productPrice < 10 OR productPrice > 1000 OR length(split_part(productPrice::VARCHAR, '.', 2)) > 2
UNION ALL
SELECT partition, "offset", 'total', transactionId FROM d
  WHERE abs(totalAmount - productPrice * productQuantity) > 0.005
UNION ALL
SELECT partition, "offset", 'currency', transactionId FROM d WHERE currency NOT IN ('USD', 'GBP')
UNION ALL
SELECT partition, "offset", 'payment', transactionId FROM d
  WHERE paymentMethod NOT IN ('credit_card', 'debit_card', 'online_transfer')
UNION ALL
SELECT partition, "offset", 'time', transactionId FROM d
  WHERE transactionDate IS NOT NULL AND NOT coalesce(
    regexp_full_match(transactionDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,6}}')
    AND TRY_CAST(replace(transactionDate, 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
"""

HISTORY_TOPIC_OVERLAP_SQL = f"""
WITH {_DECODED},
h AS (
  SELECT transaction_id AS id, 1 AS is_history,
    row(transaction_id, product_id, product_name, product_category, product_price, product_quantity,
        product_brand, currency, customer_id, timezone('UTC', transaction_date), payment_method, total_amount) AS v
  FROM txn_history WHERE transaction_id IS NOT NULL
),
m AS (
  SELECT transactionId AS id, 0 AS is_history,
    row(transactionId, productId, productName, productCategory, productPrice, productQuantity,
        productBrand, currency, customerId,
        CASE WHEN regexp_full_match(transactionDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,6}}')
             THEN TRY_CAST(replace(transactionDate, 'T', ' ') AS TIMESTAMP) END,
        paymentMethod, totalAmount) AS v
  FROM decoded WHERE NOT malformed AND transactionId IS NOT NULL
),
both_sides AS (SELECT * FROM h UNION ALL SELECT * FROM m)
SELECT id AS transaction_id, sum(is_history)::BIGINT AS history_rows, sum(1 - is_history)::BIGINT AS messages,
  count(DISTINCT v) = 1 AS agree
FROM both_sides GROUP BY id HAVING sum(is_history) > 0 AND sum(1 - is_history) > 0
"""

MERGE_CATEGORY_WINDOW_SINK_SQL = f"""
WITH {_DECODED}, {_FLAGGED},
new_rows AS (
  SELECT timezone('UTC', window_start) AS event_hour, productCategory, count(transactionId) AS num_orders,
    sum(cents)::DECIMAL(18, 2) AS total_amount
  FROM marked WHERE NOT late AND finished GROUP BY ALL
)
SELECT * FROM window_sink_rows
UNION ALL
SELECT * FROM new_rows n WHERE NOT EXISTS (
  SELECT 1 FROM window_sink_rows t
  WHERE t.event_hour = n.event_hour AND t.productCategory IS NOT DISTINCT FROM n.productCategory)
"""

MERGE_TOTAL_WINDOW_SINK_SQL = f"""
WITH {_DECODED}, {_FLAGGED},
new_rows AS (
  SELECT timezone('UTC', window_start) AS event_hour, count(transactionId) AS num_orders,
    sum(cents)::DECIMAL(18, 2) AS total_amount
  FROM marked WHERE NOT late AND finished GROUP BY ALL
)
SELECT * FROM window_total_rows
UNION ALL
SELECT * FROM new_rows n WHERE NOT EXISTS (SELECT 1 FROM window_total_rows t WHERE t.event_hour = n.event_hour)
"""

INSERT_REPLAY_ROWS_SQL = f"""
WITH {_DECODED}, {_STRICT}
SELECT * FROM txn_history
UNION ALL
SELECT transactionId, productId, productName, productCategory, productPrice, productQuantity, productBrand,
  currency, customerId,
  timezone('UTC', CASE WHEN regexp_full_match(transactionDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,6}}')
       THEN TRY_CAST(replace(transactionDate, 'T', ' ') AS TIMESTAMP) END),
  paymentMethod, totalAmount
FROM strict WHERE reason IS NULL
"""

BACKFILL_LEDGER_FROM_HISTORY_SQL = """
WITH h AS (
  SELECT DISTINCT * FROM txn_history h
  WHERE transaction_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ledger_rows l WHERE l.transactionId = h.transaction_id)
),
c AS (
  SELECT *,
    CASE WHEN abs(product_price) < 1e17 AND abs(round(TRY_CAST(product_price::VARCHAR AS DECIMAL(38, 20)), 2)) < 100000000
         THEN round(TRY_CAST(product_price::VARCHAR AS DECIMAL(38, 20)), 2) END AS price_cents,
    CASE WHEN abs(total_amount) < 1e17 AND abs(round(TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 20)), 2)) < 100000000
         THEN round(TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 20)), 2) END AS total_cents,
    count(*) OVER (PARTITION BY transaction_id) AS n
  FROM h
)
SELECT * FROM ledger_rows
UNION ALL
SELECT transaction_id, product_id, product_name, product_category, price_cents::DECIMAL(10, 2), product_quantity,
  product_brand, currency, customer_id, transaction_date, payment_method, total_cents::DECIMAL(10, 2)
FROM c
WHERE n = 1 AND NOT ((product_price IS NOT NULL AND price_cents IS NULL) OR (total_amount IS NOT NULL AND total_cents IS NULL))
"""

CORRECTED_TRANSACTIONS_SQL = f"""
WITH {_DECODED},
m AS (SELECT * FROM decoded WHERE NOT malformed AND transactionId IS NOT NULL),
ends AS (
  SELECT transactionId, count(*) AS n,
    arg_min({{'p': partition, 'o': "offset", 'productId': productId, 'productName': productName,
             'productCategory': productCategory, 'productPrice': productPrice, 'productQuantity': productQuantity,
             'productBrand': productBrand, 'currency': currency, 'customerId': customerId,
             'transactionDate': transactionDate, 'paymentMethod': paymentMethod, 'totalAmount': totalAmount}},
            {{'t': msg_ts, 'p': partition, 'o': "offset"}}) AS a,
    arg_max({{'p': partition, 'o': "offset", 'productId': productId, 'productName': productName,
             'productCategory': productCategory, 'productPrice': productPrice, 'productQuantity': productQuantity,
             'productBrand': productBrand, 'currency': currency, 'customerId': customerId,
             'transactionDate': transactionDate, 'paymentMethod': paymentMethod, 'totalAmount': totalAmount}},
            {{'t': msg_ts, 'p': partition, 'o': "offset"}}) AS b
  FROM m GROUP BY transactionId
),
diffs AS (
  SELECT transactionId, a, b, list_filter([
      CASE WHEN a.productId IS DISTINCT FROM b.productId THEN 'productId' END,
      CASE WHEN a.productName IS DISTINCT FROM b.productName THEN 'productName' END,
      CASE WHEN a.productCategory IS DISTINCT FROM b.productCategory THEN 'productCategory' END,
      CASE WHEN a.productPrice IS DISTINCT FROM b.productPrice THEN 'productPrice' END,
      CASE WHEN a.productQuantity IS DISTINCT FROM b.productQuantity THEN 'productQuantity' END,
      CASE WHEN a.productBrand IS DISTINCT FROM b.productBrand THEN 'productBrand' END,
      CASE WHEN a.currency IS DISTINCT FROM b.currency THEN 'currency' END,
      CASE WHEN a.customerId IS DISTINCT FROM b.customerId THEN 'customerId' END,
      CASE WHEN a.transactionDate IS DISTINCT FROM b.transactionDate THEN 'transactionDate' END,
      CASE WHEN a.paymentMethod IS DISTINCT FROM b.paymentMethod THEN 'paymentMethod' END,
      CASE WHEN a.totalAmount IS DISTINCT FROM b.totalAmount THEN 'totalAmount' END
    ], lambda x: x IS NOT NULL) AS changed_fields
  FROM ends WHERE n >= 2
)
SELECT transactionId, a.p AS first_partition, a.o AS first_offset, b.p AS last_partition, b.o AS last_offset,
  changed_fields
FROM diffs WHERE len(changed_fields) > 0
"""


def _typed_fields(text: str) -> tuple[str, str]:
    """(type check, field list) SQL for a JSON text column, with the decoder's rules."""
    strings = ["transactionId", "productId", "productName", "productCategory", "productBrand", "currency",
               "customerId", "transactionDate", "paymentMethod"]
    checks = [f"coalesce(json_type({text}, '$.{f}'), 'NULL') IN ('VARCHAR', 'NULL')" for f in strings]
    checks += [f"coalesce(json_type({text}, '$.{f}'), 'NULL') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')"
               for f in ("productPrice", "totalAmount")]
    checks.append(
        f"(coalesce(json_type({text}, '$.productQuantity'), 'NULL') = 'NULL' OR "
        f"(json_type({text}, '$.productQuantity') IN ('UBIGINT', 'BIGINT') AND "
        f"json_extract({text}, '$.productQuantity')::HUGEINT BETWEEN -2147483648 AND 2147483647))"
    )
    fields = []
    for f in ["transactionId", "productId", "productName", "productCategory", "productPrice", "productQuantity",
              "productBrand", "currency", "customerId", "transactionDate", "paymentMethod", "totalAmount"]:
        if f in ("productPrice", "totalAmount"):
            expr = f"json_extract({text}, '$.{f}')::DOUBLE"
        elif f == "productQuantity":
            expr = f"json_extract({text}, '$.{f}')::INTEGER"
        else:
            expr = f"json_extract_string({text}, '$.{f}')"
        fields.append(f"CASE WHEN ok THEN {expr} END AS {f}")
    return " AND ".join(checks), ",\n    ".join(fields)


_DOC_CHECKS, _DOC_FIELDS = _typed_fields("doc")

_UPSERTED_INDEX = f"""
docs_obj AS (
  SELECT doc_id, doc,
    CASE WHEN doc IS NOT NULL AND json_valid(doc) THEN json_type(doc) = 'OBJECT' ELSE false END AS is_obj
  FROM index_docs
),
docs_typed AS (SELECT *, CASE WHEN is_obj THEN {_DOC_CHECKS} ELSE false END AS ok FROM docs_obj),
docs AS (SELECT doc_id, {_DOC_FIELDS} FROM docs_typed),
latest AS (
  SELECT transactionId AS doc_id, transactionId, productId, productName, productCategory, productPrice,
    productQuantity, productBrand, currency, customerId, transactionDate, paymentMethod, totalAmount
  FROM decoded WHERE NOT malformed AND transactionId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transactionId ORDER BY msg_ts DESC, partition DESC, "offset" DESC) = 1
),
upserted AS (
  SELECT * FROM latest
  UNION ALL
  SELECT * FROM docs d WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.doc_id = d.doc_id)
)
"""

UPSERT_INDEX_DOCUMENTS_SQL = f"""
WITH {_DECODED}, {_UPSERTED_INDEX}
SELECT * FROM upserted
"""


def _cents_sql(x: str) -> str:
    return (f"CASE WHEN abs({x}) < 1e17 AND abs(round(TRY_CAST({x}::VARCHAR AS DECIMAL(38, 20)), 2)) < 100000000 "
            f"THEN round(TRY_CAST({x}::VARCHAR AS DECIMAL(38, 20)), 2) END")


def _parsed_sql(x: str) -> str:
    return (f"timezone('UTC', CASE WHEN regexp_full_match({x}, "
            r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') "
            f"THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)")


_COMPARED = [
    ("transactionId", "l.transactionId", "i.transactionId"),
    ("productId", "l.productId", "i.productId"),
    ("productName", "l.productName", "i.productName"),
    ("productCategory", "l.productCategory", "i.productCategory"),
    ("productPrice", "l.productPrice", _cents_sql("i.productPrice")),
    ("productQuantity", "l.productQuantity", "i.productQuantity"),
    ("productBrand", "l.productBrand", "i.productBrand"),
    ("currency", "l.currency", "i.currency"),
    ("customerId", "l.customerId", "i.customerId"),
    ("transactionDatetime", "l.transactionDatetime", _parsed_sql("i.transactionDate")),
    ("paymentMethod", "l.paymentMethod", "i.paymentMethod"),
    ("totalAmount", "l.totalAmount", _cents_sql("i.totalAmount")),
]

_DIFF_LIST = ",\n      ".join(
    f"CASE WHEN {a} IS DISTINCT FROM {b} THEN '{name}' END" for name, a, b in _COMPARED
)

LEDGER_INDEX_DIVERGENCE_SQL = f"""
WITH {_DECODED}, {_MERGED_LEDGER}, {_UPSERTED_INDEX},
joined AS (
  SELECT coalesce(l.transactionId, i.doc_id) AS transaction_id, l.transactionId IS NOT NULL AS in_ledger,
    i.doc_id IS NOT NULL AS in_index,
    CASE WHEN l.transactionId IS NOT NULL AND i.doc_id IS NOT NULL THEN list_filter([
      {_DIFF_LIST}
    ], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS differing_fields
  FROM merged l FULL OUTER JOIN upserted i ON l.transactionId = i.doc_id
)
SELECT * FROM joined WHERE NOT in_ledger OR NOT in_index OR len(differing_fields) > 0
"""
