"""Reference SQL (DuckDB dialect) stating what the batch queries return.

Each constant is a complete query over the input tables registered as views
under their own names.  The tests run them in DuckDB and compare the result with
the Spark plans, which are written independently with the DataFrame API.
"""

from __future__ import annotations

# Unicode white space as str.strip() removes it (see tillflow.functions.text).
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# Java's String.trim set: code points 0 to 32.
_JT = r"[\x00-\x20]"

_ISO = r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})"
_US = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})"


def _date_ts(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_ISO}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
            f"WHEN regexp_full_match({col}, '{_US}') "
            f"THEN try_strptime({col}, '%m/%d/%Y %H:%M') END")


def _int_text(col: str, typ: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS {typ}) END"


def _price_text(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST({col} AS DOUBLE) END"


def _present(col: str) -> str:
    return f"({col} IS NOT NULL AND {col} <> '' AND {col} <> 'null')"


def _java_trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_JT}+|{_JT}+$', '', 'g')"


RAW_MESSAGES = """raw_msgs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, topic_offset) AS _dup
    FROM invoice_lines) WHERE _dup = 1)"""

TYPED_LINES = f"""typed AS (
  SELECT *,
    {_int_text('Quantity')} AS q,
    {_price_text('UnitPrice')} AS price,
    {_date_ts('InvoiceDate')} AS date_ts
  FROM raw_msgs
  WHERE {_present('Description')} AND {_present('CustomerID')}),
valid AS (
  SELECT * FROM typed
  WHERE InvoiceNo IS NOT NULL AND InvoiceNo <> '' AND q IS NOT NULL
    AND price IS NOT NULL AND date_ts IS NOT NULL)"""

CATEGORY_DIM = f"""dim_rows AS (
  SELECT regexp_replace(key, '^{_WS}+|{_WS}+$', '', 'g') AS key, value, row_no
  FROM desc_categories),
dim AS (
  SELECT key, value, {_int_text('value')} AS category FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY row_no DESC) AS _rn
    FROM dim_rows WHERE key IS NOT NULL AND key <> '') WHERE _rn = 1)"""

LEDGER = """ledger AS (
  SELECT topic_partition, topic_offset, ingest_ts, CustomerID, StockCode,
    SUM(GREATEST(q, 0)::BIGINT) OVER w AS Quantity,
    SUM(GREATEST(-(q::BIGINT), 0)) OVER w AS QuantityCanceled,
    FIRST_VALUE(regexp_replace(InvoiceNo, '^C', '')) OVER w AS f_invoice,
    FIRST_VALUE(Description) OVER w AS f_desc,
    FIRST_VALUE(InvoiceDate) OVER w AS f_date,
    FIRST_VALUE(price) OVER w AS f_price,
    FIRST_VALUE(epoch(date_ts)::BIGINT) OVER w AS f_epoch
  FROM valid
  WINDOW w AS (PARTITION BY CustomerID, StockCode
               ORDER BY ingest_ts, topic_partition, topic_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

ACCEPTED = f"""positive AS (
  SELECT * FROM ledger WHERE Quantity - QuantityCanceled > 0),
categorised AS (
  SELECT p.*, d.category AS Category
  FROM positive p LEFT JOIN (SELECT key, category FROM dim WHERE category IS NOT NULL) d
    ON d.key = {_java_trim('p.f_desc')}),
accepted AS (
  SELECT topic_partition, topic_offset, ingest_ts, CustomerID, f_desc AS Description,
    f_epoch AS InvoiceDate, Quantity, f_price AS UnitPrice, Category, QuantityCanceled,
    f_price * Quantity AS amount
  FROM categorised WHERE Category IS NOT NULL)"""

_CATEG_SUMS = ",\n".join(
    f"    SUM(CASE WHEN Category = {k} THEN amount::DECIMAL(38,10) END) OVER w AS s{k},\n"
    f"    COUNT(CASE WHEN Category = {k} THEN 1 END) OVER w AS n{k}" for k in range(5))
_CATEG_COLS = ",\n".join(
    f"  CASE WHEN n{k} > 0 THEN s{k}::DOUBLE / n{k} ELSE 0.0 END AS categ_{k}" for k in range(5))

STATS = f"""qc AS (
  SELECT *, QuantityCanceled - COALESCE(LAG(QuantityCanceled) OVER (
      PARTITION BY CustomerID, Description
      ORDER BY ingest_ts, topic_partition, topic_offset), 0) AS qc_delta
  FROM accepted),
stats AS (
  SELECT topic_partition, topic_offset, ingest_ts, CustomerID, InvoiceDate,
    COUNT(*) OVER w AS Count,
    MIN(amount) OVER w AS Min,
    GREATEST(MAX(amount) OVER w, 0.0) AS Max,
    SUM(amount::DECIMAL(38,10)) OVER w AS s_all,
{_CATEG_SUMS},
    SUM(qc_delta) OVER w AS qc_total
  FROM qc
  WINDOW w AS (PARTITION BY CustomerID ORDER BY ingest_ts, topic_partition, topic_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

def _churn(seed: int) -> str:
    return (f"((('0x' || substr(md5(concat_ws('|', '{seed}', CustomerID, Count::VARCHAR)), 1, 15))"
            f"::BIGINT) % 2)::INTEGER")


def feature_rows(seed: int = 42) -> str:
    return f"""features AS (
  SELECT CustomerID, Count, to_timestamp(InvoiceDate) AS InvoiceDate, Min, Max,
    s_all::DOUBLE / Count AS Mean, s_all::DOUBLE AS Sum,
{_CATEG_COLS},
    qc_total::INTEGER AS QuantityCanceled, {_churn(seed)} AS Churn,
    topic_partition, topic_offset, ingest_ts AS available_at
  FROM stats)"""


FEATURE_COLS = ("CustomerID, Count, InvoiceDate, Min, Max, Mean, Sum, categ_0, categ_1, "
                "categ_2, categ_3, categ_4, QuantityCanceled, Churn")

_TRAINING_CHAIN = [RAW_MESSAGES, TYPED_LINES, CATEGORY_DIM, LEDGER, ACCEPTED, STATS, feature_rows()]


def _with(parts: list[str], select: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n" + select


RAW_TOPIC_DEDUP = _with([RAW_MESSAGES], "SELECT * EXCLUDE (_dup) FROM raw_msgs")

DROP_MISSING_KEYS = (f"SELECT * FROM invoice_lines WHERE {_present('Description')} "
                     f"AND {_present('CustomerID')}")

STRIP_CANCEL_PREFIX = _with([RAW_MESSAGES], "SELECT topic_partition, topic_offset, "
                            "regexp_replace(InvoiceNo, '^C', '') AS InvoiceNo FROM raw_msgs")

CAST_RAW_FIELDS = _with([RAW_MESSAGES], f"""SELECT topic_partition, topic_offset,
  {_int_text('Quantity')} AS Quantity, {_price_text('UnitPrice')} AS UnitPrice,
  ({_int_text('Quantity')} IS NOT NULL AND {_price_text('UnitPrice')} IS NOT NULL) AS valid
FROM raw_msgs""")

PARSE_INVOICE_DATE = _with([RAW_MESSAGES], f"""SELECT topic_partition, topic_offset,
  epoch({_date_ts('InvoiceDate')})::BIGINT AS invoice_epoch,
  to_timestamp(epoch({_date_ts('InvoiceDate')})) AS invoice_ts
FROM raw_msgs""")

CATEGORY_DIM_LOAD = _with([CATEGORY_DIM], "SELECT key, value, category FROM dim")

QUANTITY_LEDGER = _with([RAW_MESSAGES, TYPED_LINES, LEDGER], """SELECT topic_partition,
  topic_offset, CustomerID, StockCode, f_invoice AS InvoiceNo, f_desc AS Description,
  f_date AS InvoiceDate, f_price AS UnitPrice, Quantity, QuantityCanceled FROM ledger""")

NET_POSITIVE_FILTER = _with([RAW_MESSAGES, TYPED_LINES, LEDGER], """SELECT topic_partition,
  topic_offset, CustomerID, StockCode, f_invoice AS InvoiceNo, f_desc AS Description,
  f_date AS InvoiceDate, f_price AS UnitPrice, Quantity, QuantityCanceled FROM ledger
WHERE Quantity - QuantityCanceled > 0""")

_ACCEPTED_CHAIN = [RAW_MESSAGES, TYPED_LINES, CATEGORY_DIM, LEDGER, ACCEPTED]

CATEGORY_JOIN_STRICT = _with(_ACCEPTED_CHAIN, """SELECT topic_partition, topic_offset,
  CustomerID, Description, InvoiceDate, Quantity, UnitPrice, Category, QuantityCanceled
FROM accepted""")

LINE_AMOUNT = _with(_ACCEPTED_CHAIN, """SELECT topic_partition, topic_offset, CustomerID,
  Category, amount FROM accepted""")

CUSTOMER_RUNNING_STATS = _with(_ACCEPTED_CHAIN + [STATS], """SELECT topic_partition,
  topic_offset, CustomerID, Count, Min, Max, s_all::DOUBLE AS Sum, s_all::DOUBLE / Count AS Mean
FROM stats""")

CATEGORY_RUNNING_AVG = _with(_ACCEPTED_CHAIN + [STATS], f"""SELECT topic_partition,
  topic_offset, CustomerID,
{_CATEG_COLS}
FROM stats""")

CANCELLED_RUNNING_TOTAL = _with(_ACCEPTED_CHAIN + [STATS], """SELECT topic_partition,
  topic_offset, CustomerID, qc_total::INTEGER AS QuantityCanceled FROM stats""")

TRAINING_FEATURES = _with(_TRAINING_CHAIN, f"SELECT {FEATURE_COLS} FROM features")

CHURN_LABEL = _with(_TRAINING_CHAIN, "SELECT CustomerID, Count, Churn FROM features")

_LATEST = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY Count DESC) AS _rn
    FROM features) WHERE _rn = 1)"""

CUSTOMER_FEATURES_LATEST = _with(_TRAINING_CHAIN + [_LATEST], f"SELECT {FEATURE_COLS} FROM latest")

CUSTOMER_FEATURES_ASOF = _with(_TRAINING_CHAIN, f"""SELECT {FEATURE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY Count DESC) AS _rn
  FROM features WHERE available_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00') WHERE _rn = 1""")

LEDGER_FINAL_STATE = _with([RAW_MESSAGES, TYPED_LINES], """SELECT CustomerID, StockCode,
  arg_min(Description, (ingest_ts, topic_partition, topic_offset)) AS Description,
  arg_min(price, (ingest_ts, topic_partition, topic_offset)) AS UnitPrice,
  SUM(GREATEST(q, 0)::BIGINT) AS Quantity,
  SUM(GREATEST(-(q::BIGINT), 0)) AS QuantityCanceled,
  SUM(GREATEST(q, 0)::BIGINT) - SUM(GREATEST(-(q::BIGINT), 0)) AS net,
  COUNT(*) AS lines
FROM valid GROUP BY CustomerID, StockCode""")

UNKNOWN_DESCRIPTIONS = _with([RAW_MESSAGES, CATEGORY_DIM], f"""SELECT d AS description,
  COUNT(*) AS lines, COUNT(DISTINCT CustomerID) AS customers
FROM (SELECT {_java_trim('Description')} AS d, CustomerID FROM raw_msgs
      WHERE {_present('Description')} AND {_present('CustomerID')}) m
WHERE NOT EXISTS (SELECT 1 FROM dim WHERE dim.key = m.d AND dim.category IS NOT NULL)
GROUP BY d""")

RAW_LINE_QUARANTINE = _with([RAW_MESSAGES, CATEGORY_DIM], f"""SELECT topic_partition,
  topic_offset, reason FROM (
  SELECT topic_partition, topic_offset, unnest([
    CASE WHEN NOT ({_present('Description')} AND {_present('CustomerID')}) THEN 'missing_key' END,
    CASE WHEN InvoiceNo IS NULL OR InvoiceNo = '' THEN 'empty_invoice_no' END,
    CASE WHEN {_int_text('Quantity')} IS NULL THEN 'bad_quantity' END,
    CASE WHEN {_price_text('UnitPrice')} IS NULL THEN 'bad_price' END,
    CASE WHEN {_date_ts('InvoiceDate')} IS NULL THEN 'bad_date' END,
    CASE WHEN {_present('Description')} AND NOT EXISTS (
      SELECT 1 FROM dim WHERE dim.key = {_java_trim('raw_msgs.Description')}
        AND dim.category IS NOT NULL) THEN 'no_category' END]) AS reason
  FROM raw_msgs) WHERE reason IS NOT NULL""")

CATEGORY_KEY_CONFLICTS = _with([CATEGORY_DIM], """SELECT key, COUNT(*) AS rows,
  list(value ORDER BY row_no) AS "values",
  (list(value ORDER BY row_no DESC))[1] AS winner,
  COUNT(DISTINCT COALESCE(value, chr(0) || 'null')) > 1 AS conflicting
FROM dim_rows WHERE key IS NOT NULL AND key <> ''
GROUP BY key HAVING COUNT(*) > 1""")


# ---------------------------------------------------------------- live flow

LIVE_MESSAGES = f"""live_msgs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, topic_offset) AS _dup
    FROM live_events) WHERE _dup = 1),
live_ledger AS (
  SELECT topic_partition, topic_offset, msg_ts, CustomerID, InvoiceNo, InvoiceDate, UnitPrice,
    Description,
    CASE WHEN Quantity >= 0 THEN 2 * Quantity ELSE Quantity END AS Quantity,
    CASE WHEN Quantity >= 0 THEN 0 ELSE -Quantity END AS QuantityCanceled
  FROM live_msgs WHERE {_present('Description')} AND {_present('CustomerID')})"""

LIVE_CATEGORISED = """live_cat AS (
  SELECT l.*, COALESCE(d.category, 0) AS Category,
    (l.UnitPrice * l.Quantity)::DOUBLE AS amount
  FROM live_ledger l LEFT JOIN (SELECT key, category FROM dim WHERE category IS NOT NULL) d
    ON d.key = l.Description
  WHERE l.Quantity - l.QuantityCanceled > 0)"""

LIVE_STATS = f"""live_stats AS (
  SELECT CustomerID, InvoiceDate,
    COUNT(*) OVER w AS Count,
    MIN(amount) OVER w AS Min,
    GREATEST(MAX(amount) OVER w, 0.0) AS Max,
    SUM(amount::DECIMAL(38,10)) OVER w AS s_all,
{_CATEG_SUMS}
  FROM live_cat
  WINDOW w AS (PARTITION BY CustomerID ORDER BY msg_ts, topic_partition, topic_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

LIVE_FEATURES = _with([LIVE_MESSAGES, CATEGORY_DIM, LIVE_CATEGORISED, LIVE_STATS], f"""SELECT
  CustomerID, Count, to_timestamp(InvoiceDate) AS InvoiceDate, Min, Max,
  s_all::DOUBLE / Count AS Mean, s_all::DOUBLE AS Sum,
{_CATEG_COLS},
  0 AS QuantityCanceled, {_churn(42)} AS Churn
FROM live_stats""")

QUANTITY_LEDGER_LIVE = _with([LIVE_MESSAGES], """SELECT topic_partition, topic_offset,
  CustomerID, InvoiceNo, Description, Quantity, QuantityCanceled FROM live_ledger""")

CATEGORY_JOIN_DEFAULT = _with([LIVE_MESSAGES, CATEGORY_DIM, LIVE_CATEGORISED], """SELECT
  topic_partition, topic_offset, CustomerID, Description, Category FROM live_cat""")

TIMESTAMP_CONVERT = _with([LIVE_MESSAGES], """SELECT topic_partition, topic_offset,
  to_timestamp(InvoiceDate) AS invoice_ts, make_timestamptz(currentTs * 1000) AS current_ts
FROM live_msgs""")

# ---------------------------------------------------------------- serving

_SERVED = ["Count", "Sum", "Min", "Max", "Mean", "categ_0", "categ_1", "categ_2", "categ_3",
           "categ_4", "QuantityCanceled", "Churn"]
_SERVED_TYPES = {"Count": "BIGINT", "QuantityCanceled": "INTEGER", "Churn": "INTEGER"}


def _zero_filled(prefix: str) -> str:
    return ", ".join(f"COALESCE({prefix}{c}, 0)::{_SERVED_TYPES.get(c, 'DOUBLE')} AS {c}"
                     for c in _SERVED)


def _nearest(model: str, source: str, keys: list[str]) -> str:
    """Nearest center per row of ``source`` (identified by ``keys``), ties to the lowest segment."""
    dist = " + ".join(f"(COALESCE(s.{c}, 0) - m.center[{i + 1}]) ** 2"
                      for i, c in enumerate(["Mean", "categ_0", "categ_1", "categ_2", "categ_3",
                                             "categ_4"]))
    key_list = ", ".join(keys)
    key_sel = ", ".join(f"s.{k}" for k in keys)
    return f"""nearest AS (
  SELECT {key_list}, segment, sqrt(d2) AS distance FROM (
    SELECT {key_sel}, m.segment, {dist} AS d2,
      row_number() OVER (PARTITION BY {key_sel} ORDER BY {dist}, m.segment) AS _rn
    FROM {source} s, (SELECT DISTINCT segment, center FROM segment_model
                      WHERE model_name = '{model}') m) WHERE _rn = 1)"""


_LIVE_DISTINCT = """live_msgs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, topic_offset) AS _dup
    FROM live_events) WHERE _dup = 1)"""

ONLINE_FEATURE_JOIN = _with(_TRAINING_CHAIN + [_LATEST, _LIVE_DISTINCT], f"""SELECT
  e.topic_partition, e.topic_offset, e.CustomerID, {_zero_filled('l.')}
FROM live_msgs e LEFT JOIN latest l ON l.CustomerID = e.CustomerID""")

_ASOF = """asof_rows AS (
  SELECT e.topic_partition, e.topic_offset, f.available_at, f.Count, f.Sum, f.Min, f.Max,
    f.Mean, f.categ_0, f.categ_1, f.categ_2, f.categ_3, f.categ_4, f.QuantityCanceled, f.Churn
  FROM live_msgs e LEFT JOIN (
    SELECT * FROM (
      SELECT e2.topic_partition AS tp, e2.topic_offset AS tof, f2.*,
        row_number() OVER (PARTITION BY e2.topic_partition, e2.topic_offset
                           ORDER BY f2.available_at DESC, f2.Count DESC) AS _rn
      FROM live_msgs e2 JOIN features f2
        ON f2.CustomerID = e2.CustomerID AND f2.available_at <= make_timestamptz(e2.currentTs * 1000))
    WHERE _rn = 1) f ON f.tp = e.topic_partition AND f.tof = e.topic_offset)"""

FEATURE_ASOF_JOIN = _with(_TRAINING_CHAIN + [_LIVE_DISTINCT, _ASOF], f"""SELECT
  a.topic_partition, a.topic_offset, e.CustomerID, a.available_at, {_zero_filled('a.')}
FROM asof_rows a JOIN live_msgs e USING (topic_partition, topic_offset)""")

_EVENT_COLS = ("e.topic_partition, e.topic_offset, e.InvoiceNo, to_timestamp(e.InvoiceDate) AS "
               "InvoiceDate, e.Quantity, e.UnitPrice, e.Description, e.CustomerID, e.Country, "
               "e.currentTs")

SCORE_EVENTS = _with(
    _TRAINING_CHAIN + [_LATEST, _LIVE_DISTINCT, f"""scored_in AS (
  SELECT e.*, {_zero_filled('l.')}
  FROM live_msgs e LEFT JOIN latest l ON l.CustomerID = e.CustomerID)""",
                       _nearest("segments_a", "scored_in", ["topic_partition", "topic_offset"])],
    f"""SELECT {_EVENT_COLS}, {', '.join('e.' + c for c in _SERVED)},
  n.segment::DOUBLE AS prediction, 1717977600000::BIGINT AS predictionTs
FROM scored_in e JOIN nearest n USING (topic_partition, topic_offset)""")

SEGMENT_SCORE = _with(_TRAINING_CHAIN + [_LATEST, _nearest("segments_a", "latest", ["CustomerID"])],
                      "SELECT CustomerID, segment, distance FROM nearest")

SEGMENT_COUNTS_PER_MINUTE = f"""SELECT make_timestamptz((currentTs // 60000) * 60000 * 1000) AS window_start,
  prediction::INTEGER AS segment, COUNT(*) AS events
FROM ({SCORE_EVENTS}) GROUP BY 1, 2"""

# ---------------------------------------------------------------- latency monitor

SCORED_TIMES = """sc_msgs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic_partition, topic_offset) AS _dup
    FROM scored_events) WHERE _dup = 1),
sc_base AS (
  SELECT *, epoch_ms(msg_ts) AS msg_ms,
    CASE WHEN currentTs >= 0 THEN currentTs
         WHEN currentTs IS NULL THEN epoch_ms(msg_ts)
         WHEN topic_offset = MIN(topic_offset) OVER (PARTITION BY topic_partition)
           THEN epoch_ms(msg_ts) END AS base
  FROM sc_msgs),
sc_timed AS (
  SELECT *, COALESCE(base, MAX(base) OVER (PARTITION BY topic_partition ORDER BY topic_offset
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS event_ms
  FROM sc_base)"""


def _graced(partition: str) -> str:
    part = f"PARTITION BY {partition} " if partition else ""
    return f"""sc_graced AS (
  SELECT *, (event_ms // 60000) * 60000 AS ws,
    MAX(event_ms) OVER ({part}ORDER BY msg_ts, topic_partition, topic_offset
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_ms
  FROM sc_timed),
sc_kept AS (
  SELECT * FROM sc_graced WHERE NOT (ws + 60000 <= stream_ms - 300000) AND currentTs IS NOT NULL)"""


EVENT_TIME_ASSIGN = _with([SCORED_TIMES], "SELECT topic_partition, topic_offset, event_ms FROM sc_timed")

LATE_EVENT_FILTER = _with([SCORED_TIMES, _graced("")], """SELECT topic_partition, topic_offset,
  make_timestamptz(ws * 1000) AS window_start, (ws + 60000 <= stream_ms - 300000) AS dropped
FROM sc_graced""")

LATENCY_PER_MINUTE = _with([SCORED_TIMES, _graced("")], """SELECT
  make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 60000) * 1000) AS window_end,
  COUNT(*) AS count, SUM(predictionTs - currentTs)::BIGINT AS sum,
  SUM(predictionTs - currentTs)::DOUBLE / COUNT(*) AS avgTime
FROM sc_kept GROUP BY ws""")

LATENCY_PER_MINUTE_BY_MODEL = _with([SCORED_TIMES, _graced("model_name")], """SELECT model_name,
  make_timestamptz(ws * 1000) AS window_start, make_timestamptz((ws + 60000) * 1000) AS window_end,
  COUNT(*) AS count, SUM(predictionTs - currentTs)::BIGINT AS sum,
  SUM(predictionTs - currentTs)::DOUBLE / COUNT(*) AS avgTime
FROM sc_kept GROUP BY model_name, ws""")

METRICS_RANGE_QUERY = ("SELECT * FROM (" + LATENCY_PER_MINUTE + ") WHERE epoch_ms(window_start) "
                       "BETWEEN 1717200000000 AND 1717372800000 ORDER BY window_start")


# ---------------------------------------------------------------- files, topics, archives

_EXPORT_ROWS = """export_rows AS (
  SELECT regexp_extract(src_file, '([^/]*)$', 1) AS src_file, src_line,
    row_number() OVER (PARTITION BY src_file ORDER BY src_line) AS data_line,
    InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
  FROM (SELECT *, row_number() OVER (PARTITION BY src_file, src_line
                                     ORDER BY topic_partition, topic_offset) AS _rn
        FROM invoice_lines) WHERE _rn = 1)"""


def _null_text(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'null' ELSE {col} END AS {col}"


CSV_DIR_INGEST = _with([_EXPORT_ROWS], "SELECT src_file, data_line AS src_line, " + ", ".join(
    _null_text(c) for c in ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                            "UnitPrice", "CustomerID", "Country"]) + " FROM export_rows")

CSV_TYPED_SCAN = _with([_EXPORT_ROWS], """SELECT src_file, data_line AS src_line,
  COALESCE(InvoiceNo, '') AS InvoiceNo, COALESCE(StockCode, '') AS StockCode,
  COALESCE(Description, '') AS Description, TRY_CAST(Quantity AS BIGINT) AS Quantity,
  COALESCE(InvoiceDate, '') AS InvoiceDate
FROM export_rows
WHERE regexp_full_match(Quantity, '-?[0-9]+') AND TRY_CAST(Quantity AS BIGINT) IS NOT NULL""")

DISTINCT_LIVE_EVENTS = _with([_LIVE_DISTINCT], "SELECT * EXCLUDE (_dup) FROM live_msgs")

DECODE_ONE_HOT = _with(["""sc AS (SELECT DISTINCT topic_partition, topic_offset FROM scored_events)"""],
                       """SELECT topic_partition, topic_offset,
  COALESCE((SELECT MAX(i) FROM range(0, 11) t(i) WHERE (topic_offset + i) % 7 = 0), 0)::DOUBLE
    AS prediction
FROM sc""")

PARQUET_TIME_PARTITIONED = _with(_TRAINING_CHAIN, f"""SELECT {FEATURE_COLS},
  to_timestamp((epoch(InvoiceDate)::BIGINT // 10) * 10) AS bucket_start FROM features""")

FEATURE_JOB = (f"SELECT *, 'training' AS flow FROM ({TRAINING_FEATURES}) "
               f"UNION ALL SELECT *, 'live' AS flow FROM ({LIVE_FEATURES})")

TOPIC_SINK_ROWS = TRAINING_FEATURES


# ---------------------------------------------------------------- data quality

TRAINING_QUARANTINE = _with(_TRAINING_CHAIN[:5], f"""SELECT topic_partition, topic_offset, reason FROM (
  SELECT topic_partition, topic_offset, unnest([
    CASE WHEN InvoiceNo IS NULL OR InvoiceNo = '' THEN 'empty_invoice_no' END,
    CASE WHEN q IS NULL THEN 'bad_quantity' END,
    CASE WHEN price IS NULL THEN 'bad_price' END,
    CASE WHEN date_ts IS NULL THEN 'bad_date' END]) AS reason
  FROM typed) WHERE reason IS NOT NULL
UNION ALL
SELECT topic_partition, topic_offset, 'no_category' AS reason FROM categorised
WHERE Category IS NULL""")

QUARANTINE_RATE_PER_FILE = f"""SELECT src_file, COUNT(*) AS lines, COUNT(f.tp) AS quarantined,
  COUNT(f.tp)::DOUBLE / COUNT(*) AS share
FROM (SELECT DISTINCT topic_partition, topic_offset, src_file FROM invoice_lines) m
LEFT JOIN (SELECT DISTINCT topic_partition AS tp, topic_offset AS tof FROM ({RAW_LINE_QUARANTINE})) f
  ON f.tp = m.topic_partition AND f.tof = m.topic_offset
GROUP BY src_file"""


SCORE_EVENTS_REPLAY = _with(
    _TRAINING_CHAIN + [_LIVE_DISTINCT, _ASOF, f"""replay_in AS (
  SELECT e.*, {_zero_filled('a.')}
  FROM live_msgs e JOIN asof_rows a USING (topic_partition, topic_offset))""",
                       _nearest("segments_a", "replay_in", ["topic_partition", "topic_offset"])],
    f"""SELECT {_EVENT_COLS}, {', '.join('e.' + c for c in _SERVED)},
  n.segment::DOUBLE AS prediction
FROM replay_in e JOIN nearest n USING (topic_partition, topic_offset)""")

FEATURE_FRESHNESS_PER_MINUTE = _with(_TRAINING_CHAIN + [_LIVE_DISTINCT, _ASOF], """SELECT
  make_timestamptz((e.currentTs // 60000) * 60000 * 1000) AS window_start,
  COUNT(*) AS events, COUNT(a.available_at) AS with_features,
  COUNT(CASE WHEN epoch_ms(a.available_at) < e.currentTs - 86400000 THEN 1 END) AS stale,
  (COUNT(a.available_at) - COUNT(CASE WHEN epoch_ms(a.available_at) < e.currentTs - 86400000
                                 THEN 1 END))::DOUBLE / COUNT(*) AS fresh_share
FROM asof_rows a JOIN live_msgs e USING (topic_partition, topic_offset)
GROUP BY 1""")
