"""Reference SQL (DuckDB dialect) for the station jobs and reports.

Independent statements, over the landed tables ``station_payloads`` and
``station_status_stored``, of what each Spark job returns; the test suite
compares the two. Documents are decoded with DuckDB's JSON functions.
"""

_INT = "'[+-]?[0-9]+'"
_NUM = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_FIELDS = (
    "station_id", "num_bikes_available", "num_bikes_disabled", "num_docks_available",
    "num_docks_disabled", "last_reported", "is_installed", "is_renting", "is_returning",
    "is_charging", "eightd_has_available_keys",
)
_REQUIRED_SORTED = ("last_reported", "num_bikes_available", "num_docks_available", "station_id")


def _count(t: str) -> str:
    d = f"CASE WHEN regexp_full_match({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN ({d}) > -2147483649 AND ({d}) < 2147483648 THEN CAST(trunc({d}) AS INTEGER) END"


def _flag(t: str) -> str:
    return (f"CASE WHEN regexp_full_match({t}, {_INT}) THEN regexp_matches({t}, '[1-9]') "
            f"WHEN {t} = 'true' THEN true WHEN {t} = 'false' THEN false END")


def _bool(t: str) -> str:
    return f"CASE WHEN {t} = 'true' THEN true WHEN {t} = 'false' THEN false END"


def _epoch(t: str) -> str:
    x = f"CASE WHEN regexp_full_match({t}, {_INT}) THEN TRY_CAST({t} AS BIGINT) END"
    return f"CASE WHEN ({x}) BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(({x}) * 1000000) END"


_DOCS = f"""
d0 AS (
  SELECT object_key, system_id, received_at, body,
         CASE WHEN coalesce(json_valid(body), false) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj
  FROM station_payloads
),
d1 AS (
  SELECT *,
         CASE WHEN is_obj THEN json_extract_string(body, '$.last_updated') END AS lu_text,
         CASE WHEN is_obj THEN json_type(body, '$.data.stations') END AS st_type,
         CASE WHEN is_obj AND json_type(body, '$.data.stations') = 'ARRAY'
              THEN json_extract(body, '$.data.stations[*]') END AS els
  FROM d0
),
d2 AS (
  SELECT *,
         CASE WHEN regexp_full_match(lu_text, {_INT}) THEN TRY_CAST(lu_text AS BIGINT) END AS lu,
         list_filter([{", ".join(
    f"CASE WHEN NOT coalesce(list_bool_or(list_transform(els, lambda e: json_exists(e, '$.{f}'))), false) THEN '{f}' END"
    for f in _REQUIRED_SORTED)}], lambda x: x IS NOT NULL) AS absent
  FROM d1
),
docs AS (
  SELECT object_key, system_id, received_at, body, els, lu,
         make_timestamp(lu * 1000000) AS snapshot_ts, strftime(make_timestamp(lu * 1000000), '%Y-%m-%d') AS dt,
         CASE WHEN NOT is_obj THEN 'invalid_json'
              WHEN lu IS NULL THEN 'no_last_updated'
              WHEN st_type IS DISTINCT FROM 'ARRAY' THEN 'no_stations'
              WHEN len(els) = 0 THEN 'empty_stations'
              WHEN len(absent) > 0 THEN 'missing_field' END AS reason,
         absent
  FROM d2
),
elements AS (
  SELECT object_key, system_id, received_at, snapshot_ts, dt, unnest(els) AS e,
         CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS position
  FROM docs WHERE reason IS NULL
),
typed AS (
  SELECT object_key, system_id, received_at, position,
         json_extract_string(e, '$.station_id') AS station_id,
         {_count("json_extract_string(e, '$.num_bikes_available')")} AS num_bikes_available,
         {_count("json_extract_string(e, '$.num_bikes_disabled')")} AS num_bikes_disabled,
         {_count("json_extract_string(e, '$.num_docks_available')")} AS num_docks_available,
         {_count("json_extract_string(e, '$.num_docks_disabled')")} AS num_docks_disabled,
         {_flag("json_extract_string(e, '$.is_installed')")} AS is_installed,
         {_flag("json_extract_string(e, '$.is_renting')")} AS is_renting,
         {_flag("json_extract_string(e, '$.is_returning')")} AS is_returning,
         {_bool("json_extract_string(e, '$.is_charging')")} AS is_charging,
         {_bool("json_extract_string(e, '$.eightd_has_available_keys')")} AS eightd_has_available_keys,
         {_epoch("json_extract_string(e, '$.last_reported')")} AS last_reported,
         snapshot_ts, dt
  FROM elements
),
readings AS (
  SELECT * FROM typed
  WHERE station_id IS NOT NULL AND last_reported IS NOT NULL
    AND num_bikes_available >= 0 AND num_docks_available >= 0
)"""

_STATUS_COLS = (
    "station_id, num_bikes_available, num_bikes_disabled, num_docks_available, num_docks_disabled, "
    "is_installed, is_renting, is_returning, is_charging, eightd_has_available_keys, last_reported, snapshot_ts, dt"
)

_MERGED = f"""
touched AS (SELECT DISTINCT dt FROM readings),
candidates AS (
  SELECT {_STATUS_COLS}, 0 AS src, NULL::TIMESTAMP AS received_at, NULL::VARCHAR AS object_key, NULL::INTEGER AS position
  FROM station_status_stored WHERE dt IN (SELECT dt FROM touched)
  UNION ALL
  SELECT {_STATUS_COLS}, 1, received_at, object_key, position FROM readings
),
merged AS (
  SELECT {_STATUS_COLS} FROM station_status_stored WHERE dt NOT IN (SELECT dt FROM touched)
  UNION ALL
  SELECT {_STATUS_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY dt, station_id, last_reported
                                 ORDER BY src DESC, received_at DESC, object_key DESC, position DESC) AS rn
    FROM candidates) WHERE rn = 1
)"""

_BASE = f"WITH {_DOCS},{_MERGED}\n"

READINGS_CLEAN = _BASE + f"SELECT object_key, position, {_STATUS_COLS} FROM readings"

PAYLOAD_REJECTS = _BASE + """
SELECT object_key, system_id, received_at, reason,
       CASE WHEN reason = 'missing_field' THEN array_to_string(absent, ',') END AS missing
FROM docs WHERE reason IS NOT NULL"""

STATUS_TABLE = _BASE + f"SELECT {_STATUS_COLS} FROM merged"

MERGE_AUDIT = _BASE + """
SELECT t.dt,
       (SELECT count(*) FROM station_status_stored s WHERE s.dt = t.dt) AS stored,
       (SELECT count(*) FROM readings r WHERE r.dt = t.dt) AS incoming,
       (SELECT count(*) FROM merged m WHERE m.dt = t.dt) AS merged
FROM touched t"""

DAY_REBUILD = f"WITH {_DOCS}\n" + f"""
SELECT {_STATUS_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY dt, station_id, last_reported
                               ORDER BY received_at DESC, object_key DESC, position DESC) AS rn
  FROM readings) WHERE rn = 1"""

_REPORTED = _STATUS_COLS.split(", ")[1:10]

READING_REVISIONS = f"WITH {_DOCS},\n" + f"""
versions AS (
  SELECT {_STATUS_COLS}, 0 AS src, NULL::TIMESTAMP AS received_at, NULL::VARCHAR AS object_key, NULL::INTEGER AS position
  FROM station_status_stored
  UNION ALL
  SELECT {_STATUS_COLS}, 1, received_at, object_key, position FROM readings
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY dt, station_id, last_reported
                               ORDER BY src, received_at, object_key, position) AS n,
         count(*) OVER (PARTITION BY dt, station_id, last_reported) AS of_all
  FROM versions
),
compared AS (
  SELECT dt, station_id, last_reported, count(*) AS versions,
         concat_ws(',', {", ".join(f"CASE WHEN count(DISTINCT coalesce({c}::VARCHAR, 'none')) > 1 THEN '{c}' END" for c in sorted(_REPORTED))}) AS changed,
         max(CASE WHEN n = 1 THEN num_bikes_available END) AS first_bikes,
         max(CASE WHEN n = of_all THEN num_bikes_available END) AS last_bikes
  FROM numbered GROUP BY dt, station_id, last_reported
)
SELECT * FROM compared WHERE changed <> ''"""

DAILY_SUMMARY = _BASE + """
SELECT station_id, dt, count(*) AS readings, min(num_bikes_available) AS min_bikes,
       max(num_bikes_available) AS max_bikes, avg(num_bikes_available) AS avg_bikes,
       avg(num_docks_available) AS avg_docks, min(last_reported) AS first_report, max(last_reported) AS last_report
FROM merged GROUP BY station_id, dt"""

HOURLY_OCCUPANCY = _BASE + """
SELECT station_id, CAST(hour(last_reported) AS INTEGER) AS hour, count(*) AS readings,
       avg(num_bikes_available) AS avg_bikes,
       avg(CASE WHEN num_bikes_available + num_docks_available > 0
                THEN num_bikes_available / (num_bikes_available + num_docks_available) END) AS avg_occupancy
FROM merged GROUP BY ALL"""

PEAK_OFFPEAK = _BASE + """
SELECT station_id,
       count(*) FILTER (WHERE hour(last_reported) IN (7, 8, 9, 17, 18, 19)) AS peak_readings,
       count(*) FILTER (WHERE hour(last_reported) NOT IN (7, 8, 9, 17, 18, 19)) AS offpeak_readings,
       avg(num_bikes_available) FILTER (WHERE hour(last_reported) IN (7, 8, 9, 17, 18, 19)) AS peak_avg_bikes,
       avg(num_bikes_available) FILTER (WHERE hour(last_reported) NOT IN (7, 8, 9, 17, 18, 19)) AS offpeak_avg_bikes,
       peak_avg_bikes - offpeak_avg_bikes AS difference
FROM merged GROUP BY station_id"""

SERVICE_FLAGS = _BASE + """
SELECT station_id, dt, count(*) AS readings,
       count(*) FILTER (WHERE NOT is_installed) AS not_installed,
       count(*) FILTER (WHERE NOT is_renting) AS not_renting,
       count(*) FILTER (WHERE NOT is_returning) AS not_returning,
       count(*) FILTER (WHERE is_installed IS NULL OR is_renting IS NULL OR is_returning IS NULL) AS flags_unknown
FROM merged GROUP BY station_id, dt"""

REPORT_LAG = _BASE + """
SELECT station_id, dt, count(*) AS readings,
       avg(date_diff('second', last_reported, snapshot_ts)) AS avg_lag_seconds,
       max(date_diff('second', last_reported, snapshot_ts)) AS max_lag_seconds,
       count(*) FILTER (WHERE date_diff('second', last_reported, snapshot_ts) > 3600) AS stale_readings
FROM merged GROUP BY station_id, dt"""

BIKES_PER_SNAPSHOT = _BASE + """
SELECT d.object_key, d.system_id, d.snapshot_ts, count(r.position) AS stations,
       coalesce(sum(r.num_bikes_available), 0)::BIGINT AS bikes,
       coalesce(sum(r.num_docks_available), 0)::BIGINT AS docks
FROM docs d LEFT JOIN readings r ON d.object_key = r.object_key
WHERE d.reason IS NULL GROUP BY d.object_key, d.system_id, d.snapshot_ts"""

FIELD_PRESENCE = _BASE + """
SELECT system_id, dt, field, count(*) AS documents,
       count(*) FILTER (WHERE coalesce(list_bool_or(list_transform(els, lambda e: json_exists(e, '$.' || field))), false))
         AS with_field
FROM docs, (SELECT unnest([""" + ", ".join(f"'{f}'" for f in _FIELDS) + """]) AS field)
WHERE reason IS NULL GROUP BY system_id, dt, field"""

DUPLICATE_PAYLOADS = """
SELECT arg_min(object_key, (received_at, object_key)) AS first_key,
       arg_min(system_id, (received_at, object_key)) AS system_id,
       count(*) AS copies, max(received_at) AS last_received
FROM station_payloads GROUP BY body HAVING count(*) >= 2"""

_LATEST = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, last_reported ORDER BY dt DESC) AS rn FROM merged)
  WHERE rn = 1
)"""

FLOW_DELTAS = _BASE.rstrip() + "," + _LATEST + """
, d AS (
  SELECT station_id, CAST(last_reported AS DATE) AS day,
         num_bikes_available - lag(num_bikes_available) OVER (PARTITION BY station_id ORDER BY last_reported) AS delta
  FROM latest
)
SELECT station_id, day,
       coalesce(sum(delta) FILTER (WHERE delta > 0), 0)::BIGINT AS bikes_in,
       coalesce(sum(-delta) FILTER (WHERE delta < 0), 0)::BIGINT AS bikes_out,
       count(*) FILTER (WHERE delta <> 0) AS changes
FROM d GROUP BY station_id, day"""

STOCKOUT_EPISODES = _BASE.rstrip() + "," + _LATEST + """
, k AS (
  SELECT station_id, last_reported, 'empty' AS kind, num_bikes_available = 0 AS s FROM latest
  UNION ALL
  SELECT station_id, last_reported, 'full', num_docks_available = 0 FROM latest
),
g AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, kind ORDER BY last_reported)
          - row_number() OVER (PARTITION BY station_id, kind, s ORDER BY last_reported) AS grp,
         lead(last_reported) OVER (PARTITION BY station_id, kind ORDER BY last_reported) AS nxt
  FROM k
)
SELECT station_id, kind, min(last_reported) AS start_ts, arg_max_null(nxt, last_reported) AS end_ts, count(*) AS readings
FROM g WHERE s GROUP BY station_id, kind, grp"""

LATE_PAYLOADS = _BASE + """
, ok AS (SELECT object_key, system_id, received_at, lu, snapshot_ts FROM docs
         WHERE reason IS NULL OR reason NOT IN ('invalid_json', 'no_last_updated'))
SELECT a.object_key, a.system_id, a.snapshot_ts, a.received_at,
       date_diff('second', a.snapshot_ts, a.received_at) AS delay_seconds, count(*) AS newer_before
FROM ok a JOIN ok b ON a.system_id = b.system_id AND b.lu > a.lu AND b.received_at < a.received_at
GROUP BY ALL"""

PARTITION_ROWS = _BASE + "SELECT dt, count(*) AS rows FROM merged GROUP BY dt"

CAPACITY_CHANGES = _BASE.rstrip() + "," + _LATEST + """
, c AS (
  SELECT station_id, CAST(last_reported AS DATE) AS day, last_reported,
         greatest(coalesce(num_bikes_available, 0), 0) + greatest(coalesce(num_bikes_disabled, 0), 0)
         + greatest(coalesce(num_docks_available, 0), 0) + greatest(coalesce(num_docks_disabled, 0), 0) AS capacity
  FROM latest
),
d AS (SELECT *, lag(capacity) OVER (PARTITION BY station_id ORDER BY last_reported) AS prev FROM c)
SELECT station_id, day, count(*) AS readings, count(*) FILTER (WHERE capacity <> prev) AS capacity_changes,
       min(capacity) AS min_capacity, max(capacity) AS max_capacity
FROM d GROUP BY station_id, day"""

# The streaming job's final result, stated over the whole table: the first
# received copy of each body, its valid readings, hourly windows per system.
HOURLY_BIKES = """
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY body ORDER BY received_at, object_key) AS rn
                 FROM station_payloads) WHERE rn = 1
),
""" + _DOCS.replace("FROM station_payloads", "FROM firsts") + """
, per_snapshot AS (
  SELECT system_id, time_bucket(INTERVAL 1 HOUR, snapshot_ts) AS window_start, snapshot_ts,
         count(*) AS readings, sum(num_bikes_available) AS bikes
  FROM readings GROUP BY ALL
)
SELECT system_id, window_start, count(*) AS snapshots, sum(readings)::BIGINT AS readings,
       sum(bikes) / sum(readings) AS avg_bikes
FROM per_snapshot GROUP BY system_id, window_start"""
