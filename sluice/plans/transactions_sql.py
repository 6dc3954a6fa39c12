"""Reference SQL (DuckDB dialect) for the transaction jobs and reports.

Each constant states, independently of the Spark code, what one job or
report returns over the landed table ``txn_raw``; the test suite runs both
and compares them. Date formats are guarded by full-match patterns because
DuckDB's ``strptime`` would otherwise accept padded text.
"""

# Unicode White_Space code points, as in the cleaning rules.
_WS = (
    "(chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160)"
    " || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197)"
    " || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)"
    " || chr(8239) || chr(8287) || chr(12288))"
)
_VALID = "('paid','voided','pending_payment','refunded','charged_back','pre_authorized','expired','partially_refunded')"
_UNPAID = "('voided','pending_payment','expired','pre_authorized')"
_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _nt(c: str) -> str:
    return f"CASE WHEN {c} IN ('', 'NULL', 'null', 'NaN', 'nan') THEN NULL ELSE {c} END"


def _date(c: str) -> str:
    return (
        f"coalesce("
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d')::date END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::date END, "
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%dT%H:%M:%S')::date END)"
    )


def _amount(c: str) -> str:
    parsed = f"CASE WHEN regexp_full_match({c}, {_NUM}) THEN TRY_CAST({c} AS DOUBLE) END"
    return f"CASE WHEN ({parsed}) >= 0 AND ({parsed}) < 1e9 THEN ({parsed}) END"


# Null tokens, then trimming of the four text columns (before any check).
_TEXT = f"""
text AS (
  SELECT trim(id0, {_WS}) AS id, trim(name0, {_WS}) AS name, trim(company_id0, {_WS}) AS company_id,
         amount0 AS amount, trim(status0, {_WS}) AS status, created_at0 AS created_at, paid_at0 AS paid_at,
         src_file, src_line
  FROM (SELECT {_nt('id')} AS id0, {_nt('name')} AS name0, {_nt('company_id')} AS company_id0,
               {_nt('amount')} AS amount0, {_nt('status')} AS status0, {_nt('created_at')} AS created_at0,
               {_nt('paid_at')} AS paid_at0, src_file, src_line
        FROM txn_raw)
)"""

_PREP = f"""
prep AS (
  SELECT CASE WHEN regexp_full_match(id, '[0-9a-fA-F]{{40}}') THEN id END AS id,
         CASE WHEN NOT contains(name, '0x') THEN name END AS name,
         CASE WHEN regexp_full_match(company_id, '[0-9a-fA-F]{{40}}') THEN company_id END AS company_id,
         amount, status, created_at, paid_at, src_file, src_line
  FROM text
),
pairs AS (
  SELECT name, company_id, count(*) AS freq FROM prep
  WHERE name IS NOT NULL AND company_id IS NOT NULL GROUP BY name, company_id
),
c2n AS (
  SELECT company_id AS k, name AS v, freq FROM (
    SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY freq DESC, name) AS rn FROM pairs)
  WHERE rn = 1
),
n2c AS (
  SELECT name AS k, company_id AS v, freq FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY freq DESC, company_id) AS rn FROM pairs)
  WHERE rn = 1
)"""

_CLEAN = f"""
imp AS (
  SELECT p.id,
         CASE WHEN p.name IS NULL AND p.company_id IS NOT NULL THEN c2n.v ELSE p.name END AS name,
         CASE WHEN p.company_id IS NULL AND p.name IS NOT NULL THEN n2c.v ELSE p.company_id END AS company_id,
         p.amount, p.status, p.created_at, p.paid_at, p.src_file, p.src_line
  FROM prep p LEFT JOIN c2n ON p.company_id = c2n.k LEFT JOIN n2c ON p.name = n2c.k
  WHERE p.id IS NOT NULL
),
ruled AS (
  SELECT id, name, company_id, {_amount('amount')} AS amount,
         CASE WHEN status IN {_VALID} THEN status ELSE 'unknown' END AS status,
         {_date('created_at')} AS created_at, {_date('paid_at')} AS paid_at
  FROM imp
),
clean AS (
  SELECT id, name, company_id, amount, status, created_at,
         CASE WHEN status IN {_UNPAID} THEN NULL
              WHEN paid_at < created_at THEN NULL ELSE paid_at END AS paid_at
  FROM ruled
)"""

_STATS = """
stats AS (
  SELECT name, created_at, count(*) AS tx_count_by_name_day,
         coalesce(sum(amount), 0.0) AS amount_sum_by_name_day,
         avg(amount) AS amount_avg_by_name_day,
         count(*) FILTER (WHERE status = 'paid') AS paid_count_by_name_day
  FROM clean GROUP BY name, created_at
),
master AS (
  SELECT c.*, s.tx_count_by_name_day, s.amount_sum_by_name_day, s.amount_avg_by_name_day,
         s.paid_count_by_name_day
  FROM clean c LEFT JOIN stats s ON c.name = s.name AND c.created_at = s.created_at
)"""

_BASE = f"WITH {_TEXT},{_PREP},{_CLEAN},{_STATS}\n"

CLEANED_TRANSACTIONS = _BASE + "SELECT id, name, company_id, amount, status, created_at, paid_at FROM clean"

MASTER_TABLE = _BASE + "SELECT * FROM master"

NAME_COMPANY_PAIRS = _BASE + "SELECT name, company_id, freq FROM pairs"

NAME_COMPANY_MAPPING = _BASE + """
SELECT 'company_to_name' AS direction, k AS key_value, v AS mapped_value, freq FROM c2n
UNION ALL
SELECT 'name_to_company', k, v, freq FROM n2c"""

BRAND_DAILY_STATS = _BASE + "SELECT * FROM stats"

ROW_AUDIT = _BASE + """
SELECT count(*) AS rows_in, count(id) AS rows_out, count(*) - count(id) AS rows_dropped FROM prep"""

_RANK_ORDER = "amount_sum_by_name_day DESC NULLS LAST, name ASC NULLS LAST, created_at ASC NULLS LAST"

TOP_BRAND_DAYS = _BASE + f"""
SELECT CAST(row_number() OVER (ORDER BY {_RANK_ORDER}) AS INTEGER) AS rank,
       name, created_at, amount_sum_by_name_day, paid_count_by_name_day
FROM stats ORDER BY {_RANK_ORDER} LIMIT 10"""

TOP_BRAND_DAYS_PUBLISHED = _BASE + f"""
SELECT CAST(row_number() OVER (ORDER BY {_RANK_ORDER}) AS INTEGER) AS rank, *
FROM (SELECT DISTINCT name, created_at, amount_sum_by_name_day, paid_count_by_name_day FROM master)
ORDER BY {_RANK_ORDER} LIMIT 10"""

STATUS_DISTRIBUTION = _BASE + "SELECT status, count(*) AS n FROM master GROUP BY status"

NULL_AMOUNT_COUNT = _BASE + "SELECT count(*) FILTER (WHERE amount IS NULL) AS null_amount_rows FROM master"

DATE_ORDER_VIOLATIONS = _BASE + "SELECT count(*) FILTER (WHERE paid_at < created_at) AS violations FROM master"

DUPLICATE_IDS = _BASE + """
SELECT id, count(*) AS lines,
       count(DISTINCT (name, company_id, amount, status, created_at, paid_at)) AS versions
FROM clean GROUP BY id HAVING count(*) >= 2"""

# Profiles of the raw lines: null tokens and trimming only.
_PROFILE = f"WITH {_TEXT}\n"

COLUMN_VALIDITY = _PROFILE + f"""
, v AS (
  SELECT
    regexp_full_match(id, '[0-9a-fA-F]{{40}}') AS id_ok,
    name <> '' AND NOT contains(name, '0x') AS name_ok,
    regexp_full_match(company_id, '[0-9a-fA-F]{{40}}') AS company_id_ok,
    ({_amount('amount')}) IS NOT NULL AS amount_ok,
    status IN {_VALID} AS status_ok,
    ({_date('created_at')}) IS NOT NULL AS created_at_ok,
    ({_date('paid_at')}) IS NOT NULL AS paid_at_ok,
    id IS NULL AS id_null, name IS NULL AS name_null, company_id IS NULL AS company_id_null,
    amount IS NULL AS amount_null, status IS NULL AS status_null, created_at IS NULL AS created_at_null,
    paid_at IS NULL AS paid_at_null
  FROM text
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c}_null) AS missing, "
    f"count(*) FILTER (WHERE NOT {c}_null AND NOT coalesce({c}_ok, false)) AS malformed, "
    f"count(*) FILTER (WHERE NOT {c}_null AND coalesce({c}_ok, false)) AS valid FROM v"
    for c in ("id", "name", "company_id", "amount", "status", "created_at", "paid_at")
)

KEY_UNIQUENESS = _PROFILE + """
, k1 AS (SELECT id, count(*) AS n FROM text WHERE id IS NOT NULL GROUP BY id),
k2 AS (SELECT name, company_id, amount, created_at, count(*) AS n FROM text
       WHERE name IS NOT NULL AND company_id IS NOT NULL AND amount IS NOT NULL AND created_at IS NOT NULL
       GROUP BY ALL)
SELECT 'id' AS key_columns, coalesce(sum(n), 0)::BIGINT AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n >= 2) AS duplicated_keys, coalesce(sum(n), 0)::BIGINT - count(*) AS duplicate_rows FROM k1
UNION ALL
SELECT 'name,company_id,amount,created_at', coalesce(sum(n), 0)::BIGINT, count(*),
       count(*) FILTER (WHERE n >= 2), coalesce(sum(n), 0)::BIGINT - count(*) FROM k2"""

NAME_COMPANY_DEPENDENCY = _BASE + """
SELECT 'name_to_company' AS direction, name AS value, count(*) AS partners, sum(freq)::BIGINT AS lines
FROM pairs GROUP BY name HAVING count(*) >= 2
UNION ALL
SELECT 'company_to_name', company_id, count(*), sum(freq)::BIGINT FROM pairs GROUP BY company_id HAVING count(*) >= 2"""

_AMOUNT_ROWS = f"""
, a AS (
  SELECT CASE WHEN status IN {_VALID} THEN status ELSE 'unknown' END AS status, amount AS t,
         CASE WHEN regexp_full_match(amount, {_NUM}) THEN TRY_CAST(amount AS DOUBLE) END AS x
  FROM text
),
b AS (SELECT status, t, x FROM a UNION ALL SELECT NULL, t, x FROM a)
"""

AMOUNT_DISTRIBUTION = _PROFILE + _AMOUNT_ROWS + """
SELECT status,
       count(*) FILTER (WHERE x >= 0 AND x < 1e9) AS valid_rows,
       quantile_cont(x, 0.99) FILTER (WHERE x >= 0 AND x < 1e9) AS p99,
       quantile_cont(x, 0.999) FILTER (WHERE x >= 0 AND x < 1e9) AS p999,
       max(x) FILTER (WHERE x >= 0 AND x < 1e9) AS max_valid,
       count(*) FILTER (WHERE x IS NOT NULL AND (isnan(x) OR isinf(x) OR x >= 1e9)) AS outliers,
       count(*) FILTER (WHERE x < 0) AS negatives,
       count(*) FILTER (WHERE x = 0) AS zeros,
       count(*) FILTER (WHERE t IS NOT NULL AND x IS NULL) AS unparseable
FROM b GROUP BY status"""

STATUS_DOMAIN = _PROFILE + f"""
SELECT status, count(*) AS n, coalesce(status IN {_VALID}, false) AS valid FROM text GROUP BY status"""

_FORMAT_CASE = lambda c: (
    f"CASE WHEN {c} IS NULL THEN 'null' "
    f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL THEN 'dashed' "
    f"WHEN regexp_full_match({c}, '[0-9]{{8}}') AND try_strptime({c}, '%Y%m%d') IS NOT NULL THEN 'compact' "
    f"WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}T[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}') "
    f"AND try_strptime({c}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL THEN 'datetime' ELSE 'unparsed' END"
)

DATE_FORMATS = f"""
WITH n AS (SELECT {_nt('created_at')} AS created_at, {_nt('paid_at')} AS paid_at FROM txn_raw),
d AS (
  SELECT 'created_at' AS column_name, {_FORMAT_CASE('created_at')} AS format, {_date('created_at')} AS v FROM n
  UNION ALL
  SELECT 'paid_at', {_FORMAT_CASE('paid_at')}, {_date('paid_at')} FROM n
)
SELECT column_name, format, count(*) AS rows, min(v) AS min_date, max(v) AS max_date FROM d GROUP BY ALL"""

PAID_AT_BY_STATUS = _PROFILE + f"""
, s AS (
  SELECT CASE WHEN status IN {_VALID} THEN status ELSE 'unknown' END AS status, {_date('paid_at')} AS p FROM text
)
SELECT status, count(*) AS rows, count(*) FILTER (WHERE p IS NULL) AS paid_at_null,
       count(*) FILTER (WHERE p IS NOT NULL) AS paid_at_set, status IN {_UNPAID} AS unpaid,
       CASE WHEN status IN {_UNPAID} THEN count(*) FILTER (WHERE p IS NOT NULL)
            ELSE count(*) FILTER (WHERE p IS NULL) END AS mismatches
FROM s GROUP BY status"""

_RULES = (
    ("amount_invalid", f"amount IS NOT NULL AND ({_amount('amount')}) IS NULL"),
    ("amount_missing", "amount IS NULL"),
    ("company_id_malformed", "company_id IS NOT NULL AND NOT regexp_full_match(company_id, '[0-9a-fA-F]{40}')"),
    ("company_id_missing", "company_id IS NULL"),
    ("created_at_invalid", f"created_at IS NOT NULL AND ({_date('created_at')}) IS NULL"),
    ("created_at_missing", "created_at IS NULL"),
    ("id_malformed", "id IS NOT NULL AND NOT regexp_full_match(id, '[0-9a-fA-F]{40}')"),
    ("id_missing", "id IS NULL"),
    ("name_corrupt", "contains(name, '0x')"),
    ("name_missing", "name IS NULL"),
    ("paid_at_before_created", f"({_date('paid_at')}) < ({_date('created_at')})"),
    ("paid_at_invalid", f"paid_at IS NOT NULL AND ({_date('paid_at')}) IS NULL"),
    ("status_invalid", f"NOT coalesce(status IN {_VALID}, false)"),
)

QUARANTINE = _PROFILE + """
, r AS (
  SELECT src_file, src_line,
         list_filter([""" + ", ".join(
    f"CASE WHEN coalesce({cond}, false) THEN '{name}' END" for name, cond in _RULES) + """], lambda x: x IS NOT NULL) AS reasons,
         NOT coalesce(regexp_full_match(id, '[0-9a-fA-F]{40}'), false) AS dropped
  FROM text
)
SELECT src_file, src_line, reasons, dropped FROM r WHERE len(reasons) > 0"""

MASTER_ROW_COUNT = _BASE + "SELECT count(*) AS table_rows FROM master"

BRAND_DAY_ANOMALIES = _BASE + """
, named AS (SELECT * FROM stats WHERE name IS NOT NULL AND created_at IS NOT NULL),
med AS (SELECT name, count(*) AS days, quantile_disc(amount_sum_by_name_day, 0.5) AS median_day_sum
        FROM named GROUP BY name HAVING count(*) >= 7)
SELECT n.name, n.created_at, n.amount_sum_by_name_day, m.median_day_sum,
       n.amount_sum_by_name_day / m.median_day_sum AS ratio, m.days
FROM named n JOIN med m ON n.name = m.name
WHERE n.amount_sum_by_name_day > 5 * m.median_day_sum"""
