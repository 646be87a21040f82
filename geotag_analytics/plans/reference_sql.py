"""DuckDB statements of what the jobs compute, used as independent checks.

Each constant is a query over the input tables registered as views under their
own names (``complaint_reports``, ``reports_lite``, ``report_updates``).  They
restate the rules in plain SQL without sharing code with the Spark jobs, so a
test that runs both and compares the rows checks the Spark plans end to end.
The cleaned table is built as a common table expression that the other
statements reuse.
"""

from __future__ import annotations

# Report-time text: a date, optional [ T]HH:mm[:ss[.f{1,9}]], optional zone.
_TIME_SHAPE = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?"
_NUMBER_SHAPE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_EDGE_SPACE = r"^\s+|\s+$"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '{_EDGE_SPACE}', '', 'g')"


def _instant(expr: str) -> str:
    """UTC wall-clock TIMESTAMP of report-time text, or NULL."""
    t = _strip(expr)
    day = f"regexp_extract({t}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1)"
    hm = f"regexp_extract({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T](\\d{{2}}:\\d{{2}})', 1)"
    sec = f"regexp_extract({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:(\\d{{2}})', 1)"
    frac = f"regexp_extract({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}\\.(\\d{{1,9}})', 1)"
    zone = f"regexp_extract({t}, '([+-]\\d{{2}}:\\d{{2}})$', 1)"
    local = (
        f"try_cast({day} || ' ' || CASE WHEN {hm} = '' THEN '00:00' ELSE {hm} END || ':' "
        f"|| CASE WHEN {sec} = '' THEN '00' ELSE {sec} END || '.' || rpad(substr({frac}, 1, 6), 6, '0') AS TIMESTAMP)"
    )
    offset = (
        f"CASE WHEN {zone} = '' THEN 0 ELSE (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) "
        f"* (CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) END"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '{_TIME_SHAPE}') "
        f"THEN {local} - to_minutes(CAST({offset} AS BIGINT)) END"
    )


def _decimal(expr: str) -> str:
    t = _strip(f"CAST({expr} AS VARCHAR)")
    return (
        f"CASE WHEN regexp_full_match({t}, '{_NUMBER_SHAPE}') AND isfinite(try_cast({t} AS DOUBLE)) "
        f"THEN try_cast({t} AS DOUBLE) END"
    )


def _tags(expr: str) -> str:
    body = f"trim({expr}, '{{}}')"
    return (
        f"CASE WHEN {expr} IS NULL OR {expr} = '{{}}' OR {body} = '' THEN CAST([] AS VARCHAR[]) "
        f"ELSE list_transform(string_split({body}, ','), lambda x: {_strip('x')}) END"
    )


STATE_SQL = (
    "CASE WHEN state_done = 1.0 THEN 'เสร็จสิ้น' WHEN state_waiting = 1.0 THEN 'รอรับเรื่อง' "
    "WHEN state_in_progress = 1.0 THEN 'กำลังดำเนินการ' ELSE 'Unknown' END"
)


def _cleaned(source: str, lat: str, lon: str) -> str:
    return f"""
SELECT record_id, type, organization, comment, coords, address, subdistrict, district, province,
       ts AS timestamp, count_reopen, la AS last_activity, state_in_progress, state_waiting, state_done,
       lon, lat, solve_days, year(ts) AS year, month(ts) AS month, day(ts) AS day,
       strftime(ts, '%Y-%m') AS year_month, CAST(ts AS DATE) AS date, complaint_types,
       len(complaint_types) AS num_types, coalesce(complaint_types[1], 'Unknown') AS primary_type, state
FROM (
  SELECT *, {_instant('timestamp_text')} AS ts, {_instant('last_activity_text')} AS la,
         {_tags('type')} AS complaint_types
  FROM (
    SELECT record_id, type, organization, comment, coords, address, subdistrict, district, province,
           timestamp AS timestamp_text, last_activity AS last_activity_text,
           state_in_progress, state_waiting, state_done,
           {lon} AS lon, {lat} AS lat, {_decimal('solve_days')} AS solve_days,
           coalesce(try_cast(trunc({_decimal('count_reopen')}) AS BIGINT), 0) AS count_reopen,
           {STATE_SQL} AS state
    FROM {source}
  )
  WHERE lat BETWEEN 13.5 AND 14.0 AND lon BETWEEN 100.3 AND 100.9
)
WHERE ts IS NOT NULL
"""


CLEANED_REPORTS_SQL = _cleaned("complaint_reports", "lat", "lon")

_LITE_SOURCE = """(SELECT CAST(NULL AS BIGINT) AS record_id, type, CAST(NULL AS VARCHAR) AS organization,
  CAST(NULL AS VARCHAR) AS comment, CAST(NULL AS VARCHAR) AS coords, CAST(NULL AS VARCHAR) AS address,
  CAST(NULL AS VARCHAR) AS subdistrict, district, CAST(NULL AS VARCHAR) AS province, timestamp,
  CAST(NULL AS VARCHAR) AS count_reopen, CAST(NULL AS VARCHAR) AS last_activity,
  CAST(NULL AS DOUBLE) AS state_in_progress, CAST(NULL AS DOUBLE) AS state_waiting,
  CAST(NULL AS DOUBLE) AS state_done, lat AS lat_text, lon AS lon_text, solve_days FROM reports_lite)"""
CLEANED_LITE_REPORTS_SQL = _cleaned(_LITE_SOURCE, _decimal("lat_text"), _decimal("lon_text"))


def with_reports(body: str) -> str:
    """Prefix ``body`` with the cleaned report table as CTE ``r``."""
    return f"WITH r AS ({CLEANED_REPORTS_SQL})\n{body}"


PARSE_TIMESTAMPS_SQL = (
    f"SELECT record_id, {_instant('timestamp')} AS timestamp, {_instant('last_activity')} AS last_activity "
    "FROM complaint_reports"
)
CALENDAR_PARTS_SQL = f"""
SELECT record_id, ts AS timestamp, year(ts) AS year, month(ts) AS month, day(ts) AS day,
       strftime(ts, '%Y-%m') AS year_month, CAST(ts AS DATE) AS date
FROM (SELECT record_id, {_instant('timestamp')} AS ts FROM complaint_reports) WHERE ts IS NOT NULL
"""
PARSE_TAGS_SQL = (
    f"SELECT record_id, {_tags('type')} AS complaint_types, len({_tags('type')}) AS num_types "
    "FROM complaint_reports"
)
PRIMARY_TAG_SQL = (
    f"SELECT record_id, coalesce(({_tags('type')})[1], 'Unknown') AS primary_type FROM complaint_reports"
)
DECODE_STATE_SQL = f"SELECT record_id, {STATE_SQL} AS state FROM complaint_reports"
COERCE_NUMERIC_SQL = f"""
SELECT record_id, {_decimal('solve_days')} AS solve_days,
       coalesce(try_cast(trunc({_decimal('count_reopen')}) AS BIGINT), 0) AS count_reopen
FROM complaint_reports
"""
BOUNDS_FILTER_SQL = """
SELECT record_id, lat, lon FROM complaint_reports
WHERE lat BETWEEN 13.5 AND 14.0 AND lon BETWEEN 100.3 AND 100.9
"""
DROP_INCOMPLETE_SQL = f"""
SELECT record_id, ts AS timestamp
FROM (SELECT record_id, lat, lon, {_instant('timestamp')} AS ts FROM complaint_reports)
WHERE lat IS NOT NULL AND lon IS NOT NULL AND ts IS NOT NULL
"""
QUARANTINE_REJECTS_SQL = f"""
SELECT record_id, lat, lon, timestamp, reason FROM (
  SELECT record_id, lat, lon, timestamp,
         CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing_position'
              WHEN NOT (lat BETWEEN 13.5 AND 14.0 AND lon BETWEEN 100.3 AND 100.9) THEN 'out_of_bounds'
              WHEN {_instant('timestamp')} IS NULL THEN 'bad_timestamp' END AS reason
  FROM complaint_reports)
WHERE reason IS NOT NULL
"""
CLEAN_REPORTS_SQL = CLEANED_REPORTS_SQL
COMBINED_REPORTS_SQL = (
    f"SELECT *, 'export' AS source FROM ({CLEANED_REPORTS_SQL}) "
    f"UNION ALL SELECT *, 'lite' AS source FROM ({CLEANED_LITE_REPORTS_SQL})"
)
DEDUPE_REPORTS_SQL = f"SELECT DISTINCT * FROM ({CLEANED_REPORTS_SQL})"

_HASH = "CAST(('0x' || substr(md5('42:' || CAST(record_id AS VARCHAR)), 1, 8)) AS UBIGINT)"

PERIOD_FILTER_SQL = with_reports("SELECT record_id, year_month FROM r")
TYPE_FILTER_SQL = with_reports("SELECT record_id, primary_type FROM r")
OUTLIER_FILTER_SQL = with_reports("SELECT record_id, solve_days FROM r WHERE solve_days < 200")
SAMPLE_FRACTION_SQL = with_reports(f"SELECT record_id, year_month FROM r WHERE {_HASH} < 0.1 * 4294967296")
SAMPLE_CAP_SQL = with_reports(
    f"SELECT record_id, year_month FROM r ORDER BY {_HASH}, record_id LIMIT 5000"
)
SAMPLE_PER_PERIOD_SQL = with_reports(f"""
SELECT record_id, year_month FROM (
  SELECT record_id, year_month,
         row_number() OVER (PARTITION BY year_month ORDER BY {_HASH}, record_id) AS rn FROM r)
WHERE rn <= 500
""")
DISTINCT_PERIODS_SQL = with_reports("SELECT DISTINCT year_month FROM r ORDER BY year_month")
LATEST_PERIODS_SQL = with_reports("""
SELECT record_id, year_month FROM r
WHERE year_month IN (SELECT DISTINCT year_month FROM r ORDER BY year_month DESC LIMIT 12)
""")
HEADLINE_METRICS_SQL = with_reports("""
SELECT count(*) AS total_complaints, count(DISTINCT district) AS districts,
       avg(solve_days) AS avg_solve_days,
       (SELECT primary_type FROM r GROUP BY primary_type ORDER BY count(*) DESC, primary_type LIMIT 1) AS top_type
FROM r
""")


def _resample(key: str, calendar: str) -> str:
    return with_reports(f"""
, p AS (
  SELECT {key} AS period_end, primary_type, count(*) AS n, sum(solve_days) AS s, count(solve_days) AS c,
         sum(count_reopen) AS reopen
  FROM r GROUP BY 1, 2),
prof AS (
  SELECT period_end, sum(n) AS complaint_count, arg_min(primary_type, (-n, primary_type)) AS primary_type,
         sum(s) / sum(c) AS solve_days, sum(reopen) AS count_reopen
  FROM p GROUP BY 1),
cal AS ({calendar})
SELECT cal.period_end, coalesce(complaint_count, 0) AS complaint_count,
       coalesce(primary_type, 'Unknown') AS primary_type, solve_days,
       CAST(coalesce(count_reopen, 0) AS BIGINT) AS count_reopen
FROM cal LEFT JOIN prof USING (period_end) ORDER BY 1
""")


RESAMPLE_DAY_SQL = _resample(
    "date",
    "SELECT CAST(d AS DATE) AS period_end FROM generate_series("
    "(SELECT CAST(min(period_end) AS TIMESTAMP) FROM prof), (SELECT CAST(max(period_end) AS TIMESTAMP) FROM prof), "
    "INTERVAL 1 DAY) t(d)",
)
RESAMPLE_WEEK_SQL = _resample(
    "CAST(date + ((7 - isodow(date)) % 7) * INTERVAL 1 DAY AS DATE)",
    "SELECT CAST(d AS DATE) AS period_end FROM generate_series("
    "(SELECT CAST(min(period_end) AS TIMESTAMP) FROM prof), (SELECT CAST(max(period_end) AS TIMESTAMP) FROM prof), "
    "INTERVAL 7 DAY) t(d)",
)
RESAMPLE_MONTH_SQL = _resample(
    "last_day(date)",
    "SELECT last_day(CAST(d AS DATE)) AS period_end FROM generate_series("
    "(SELECT CAST(date_trunc('month', min(period_end)) AS TIMESTAMP) FROM prof), "
    "(SELECT CAST(date_trunc('month', max(period_end)) AS TIMESTAMP) FROM prof), INTERVAL 1 MONTH) t(d)",
)
MONTHLY_COUNTS_SQL = with_reports(
    "SELECT year_month, count(*) AS complaint_count FROM r GROUP BY 1 ORDER BY 1"
)
STATE_DISTRIBUTION_SQL = with_reports("""
SELECT state, count(*) AS complaint_count, 100.0 * count(*) / (SELECT count(*) FROM r) AS percentage
FROM r GROUP BY state
""")
SOLVE_TIME_HISTOGRAM_SQL = with_reports("""
SELECT CAST(floor(solve_days / 4.0) AS BIGINT) AS bin, floor(solve_days / 4.0) * 4.0 AS bin_start,
       (floor(solve_days / 4.0) + 1) * 4.0 AS bin_end, count(*) AS complaint_count
FROM r WHERE solve_days < 200 GROUP BY 1, 2, 3
""")


def _top_types(k: int) -> str:
    return with_reports(f"""
, t AS (SELECT primary_type, count(*) AS complaint_count FROM r GROUP BY 1
        ORDER BY complaint_count DESC, primary_type LIMIT {k})
SELECT CAST(row_number() OVER (ORDER BY complaint_count DESC, primary_type) AS INTEGER) AS rank,
       primary_type, complaint_count,
       complaint_count / (SELECT count(*) FROM r) AS share_all,
       complaint_count / (SELECT sum(complaint_count) FROM t) AS share_top
FROM t
""")


TOP_TYPES_SQL = _top_types(10)
TOP_DISTRICTS_SQL = with_reports("""
SELECT CAST(row_number() OVER (ORDER BY complaint_count DESC, district) AS INTEGER) AS rank, district, complaint_count
FROM (SELECT district, count(*) AS complaint_count FROM r WHERE district IS NOT NULL GROUP BY 1
      ORDER BY complaint_count DESC, district LIMIT 15)
""")
def _summary(rows: str) -> str:
    """Summary statistics of the rows named ``rows`` (a CTE)."""
    return f"""
SELECT count(*) AS total_complaints, strftime(min(timestamp), '%Y-%m-%d') AS start_date,
       strftime(max(timestamp), '%Y-%m-%d') AS end_date,
       (SELECT map_from_entries(list((primary_type, n))) FROM (
          SELECT primary_type, count(*) AS n FROM {rows} GROUP BY 1 ORDER BY n DESC, primary_type LIMIT 10))
         AS top_types,
       avg(solve_days) AS avg_solve_days, avg(CASE WHEN count_reopen > 0 THEN 1.0 ELSE 0.0 END) AS reopen_rate,
       count(DISTINCT district) AS districts,
       (SELECT map_from_entries(list((state, n))) FROM (SELECT state, count(*) AS n FROM {rows} GROUP BY 1))
         AS state_distribution
FROM {rows}
"""


SUMMARY_STATS_SQL = with_reports(_summary("r"))
QUICK_STATS_SQL = with_reports(f"""
, s AS (SELECT * FROM r WHERE {_HASH} < 0.01 * 4294967296),
q AS ({_summary("s")})
SELECT *,
       map_from_entries(list_transform(map_entries(top_types),
                        lambda e: {{'key': e.key, 'value': e.value / total_complaints}})) AS top_share,
       map_from_entries(list_transform(map_entries(state_distribution),
                        lambda e: {{'key': e.key, 'value': e.value / total_complaints}})) AS state_share
FROM q
""")

GRID_SNAP_SQL = with_reports("""
SELECT record_id, CAST(round_even(lat / 0.01, 0) AS BIGINT) AS lat_cell, CAST(round_even(lon / 0.01, 0) AS BIGINT) AS lon_cell,
       CAST(round_even(lat / 0.01, 0) AS BIGINT) * CAST(0.01 AS DOUBLE) AS lat_grid, CAST(round_even(lon / 0.01, 0) AS BIGINT) * CAST(0.01 AS DOUBLE) AS lon_grid
FROM r
""")
SPATIAL_GRID_SQL = with_reports("""
, c AS (SELECT CAST(round_even(lat / 0.01, 0) AS BIGINT) AS lat_cell, CAST(round_even(lon / 0.01, 0) AS BIGINT) AS lon_cell,
               primary_type, solve_days FROM r),
p AS (SELECT lat_cell, lon_cell, primary_type, count(*) AS n FROM c GROUP BY 1, 2, 3)
SELECT lat_cell, lon_cell, lat_cell * CAST(0.01 AS DOUBLE) AS lat_grid, lon_cell * CAST(0.01 AS DOUBLE) AS lon_grid, count(*) AS complaint_count,
       (SELECT arg_min(primary_type, (-n, primary_type)) FROM p
        WHERE p.lat_cell = c.lat_cell AND p.lon_cell = c.lon_cell) AS primary_type,
       avg(solve_days) AS solve_days
FROM c GROUP BY lat_cell, lon_cell
""")
DISTRICT_STATS_SQL = with_reports("""
SELECT district, count(*) AS complaint_count, avg(solve_days) AS avg_solve_days FROM r
WHERE district IS NOT NULL GROUP BY 1
""")
DISTRICT_CENTRES_SQL = with_reports("""
SELECT district, avg(lat) AS centre_lat, avg(lon) AS centre_lon FROM r WHERE district IS NOT NULL GROUP BY 1
""")
DISTRICT_JOIN_SQL = with_reports("""
SELECT district, avg(lat) AS centre_lat, avg(lon) AS centre_lon, count(*) AS complaint_count,
       avg(solve_days) AS avg_solve_days
FROM r WHERE district IS NOT NULL GROUP BY 1
""")
MAX_NORMALIZE_SQL = with_reports("""
, d AS (SELECT district, count(*) AS complaint_count FROM r WHERE district IS NOT NULL GROUP BY 1)
SELECT district, complaint_count, complaint_count / (SELECT max(complaint_count) FROM d) AS intensity FROM d
""")
DISTRICT_BUBBLES_SQL = with_reports("""
, d AS (SELECT district, avg(lat) AS centre_lat, avg(lon) AS centre_lon, count(*) AS complaint_count,
               avg(solve_days) AS avg_solve_days FROM r WHERE district IS NOT NULL GROUP BY 1),
i AS (SELECT *, complaint_count / (SELECT max(complaint_count) FROM d) AS intensity FROM d)
SELECT *, 10 + 30 * intensity AS radius, 0.3 + 0.5 * intensity AS opacity FROM i
""")
HEAT_POINTS_SQL = with_reports("SELECT lat, lon, count(*) AS weight FROM r GROUP BY 1, 2")
DENSITY_SURFACE_SQL = with_reports("""
, c AS (SELECT CAST(round_even(lat / 0.01, 0) AS BIGINT) AS lat_cell, CAST(round_even(lon / 0.01, 0) AS BIGINT) AS lon_cell,
               count(*) AS n FROM r GROUP BY 1, 2),
o AS (SELECT dx, dy, (3 - abs(dx)) * (3 - abs(dy)) AS w FROM range(-2, 3) a(dx), range(-2, 3) b(dy))
SELECT lat_cell + dx AS lat_cell, lon_cell + dy AS lon_cell, sum(n * w) / 81.0 AS density
FROM c, o GROUP BY 1, 2
""")
MARKER_CLUSTERS_SQL = with_reports("""
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(lat / (360.0 / pow(2, z + 2))) AS BIGINT) AS lat_idx,
       CAST(floor(lon / (360.0 / pow(2, z + 2))) AS BIGINT) AS lon_idx, count(*) AS point_count,
       avg(lat) AS centre_lat, avg(lon) AS centre_lon
FROM r, range(10, 19) t(z) GROUP BY 1, 2, 3
""")
_RANKS = """
, ranks AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, primary_type) AS INTEGER) AS rank, primary_type,
         CASE WHEN primary_type = 'Unknown' THEN 'gray'
              ELSE (['red', 'blue', 'green', 'purple', 'orange', 'darkred', 'lightred', 'beige', 'darkblue',
                     'darkgreen', 'cadetblue', 'darkpurple', 'pink', 'lightblue', 'lightgreen'])
                   [CAST(row_number() OVER (ORDER BY n DESC, primary_type) AS INTEGER)] END AS color
  FROM (SELECT primary_type, count(*) AS n FROM r GROUP BY 1 ORDER BY n DESC, primary_type LIMIT 15))
"""
CATEGORY_RANK_SQL = with_reports(_RANKS + "SELECT rank, primary_type, color FROM ranks")
CATEGORY_LOOKUP_SQL = with_reports(
    _RANKS + "SELECT record_id, r.primary_type, coalesce(color, 'gray') AS color FROM r LEFT JOIN ranks USING (primary_type)"
)
_LABELS = """strftime(timestamp, '%Y-%m-%d') AS day_text, CAST(round_even(solve_days, 0) AS BIGINT) AS solve_days_whole,
       substr(comment, 1, 100) || '...' AS excerpt, primary_type || ' - ' || district AS title"""
REPORT_LABELS_SQL = with_reports(f"SELECT record_id, {_LABELS} FROM r")
MARKER_POINTS_SQL = with_reports(_RANKS + f"""
SELECT record_id, lat, lon, s.primary_type, district, subdistrict, state, count_reopen, {_LABELS},
       coalesce(color, 'gray') AS color
FROM (SELECT * FROM r ORDER BY {_HASH}, record_id LIMIT 5000) s LEFT JOIN ranks USING (primary_type)
""")
TIMELINE_FEATURES_SQL = with_reports(_RANKS + f"""
SELECT record_id, year_month || '-01' AS time, lon, lat, coalesce(color, 'gray') AS color, s.primary_type, district
FROM (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY {_HASH}, record_id) AS rn FROM r
      WHERE year_month IN (SELECT DISTINCT year_month FROM r ORDER BY year_month DESC LIMIT 12)) s
LEFT JOIN ranks USING (primary_type) WHERE rn <= 500
""")

_TAGS = "tags AS (SELECT unnest(complaint_types) AS tag FROM r)"
TAG_FREQUENCY_SQL = with_reports(f", {_TAGS} SELECT tag, count(*) AS tag_count FROM tags GROUP BY 1")
_PAIRS = """
pairs AS (
  SELECT s[i] AS source, s[j] AS target, count(*) AS weight
  FROM (SELECT list_sort(complaint_types) AS s FROM r WHERE len(complaint_types) >= 2) x,
       range(1, len(s) + 1) a(i), range(1, len(s) + 1) b(j)
  WHERE i < j GROUP BY 1, 2)
"""
TAG_COOCCURRENCE_SQL = with_reports(f", {_PAIRS} SELECT source, target, weight FROM pairs")
_NODES = f"""
, {_TAGS},
nodes AS (SELECT tag AS id, count(*) AS count FROM tags GROUP BY 1 ORDER BY count DESC, id LIMIT 50),
{_PAIRS.strip()}
"""
EDGE_SEMI_JOIN_SQL = with_reports(_NODES + """
SELECT source, target, weight FROM pairs
WHERE source IN (SELECT id FROM nodes) AND target IN (SELECT id FROM nodes)
""")


def _graph_records(condition: str) -> str:
    return with_reports(_NODES + f"""
SELECT 'node' AS element, id, count, id AS label, NULL AS source, NULL AS target, CAST(NULL AS BIGINT) AS weight
FROM nodes
UNION ALL
SELECT 'edge', NULL, NULL, NULL, source, target, weight FROM pairs
WHERE source IN (SELECT id FROM nodes) AND target IN (SELECT id FROM nodes) AND {condition}
""")


BUILD_GRAPH_SQL = _graph_records("weight >= 5")
NETWORK_PAYLOAD_SQL = _graph_records("weight > 5")
_EDGES = _NODES + """
, edges AS (SELECT source, target, weight FROM pairs
            WHERE source IN (SELECT id FROM nodes) AND target IN (SELECT id FROM nodes) AND weight >= 5),
deg AS (SELECT id, count(*) AS degree FROM (SELECT source AS id FROM edges UNION ALL SELECT target FROM edges)
        GROUP BY 1),
node_degree AS (SELECT id, coalesce(degree, 0) AS degree FROM nodes LEFT JOIN deg USING (id))
"""
NODE_DEGREE_SQL = with_reports(_EDGES + "SELECT id, degree FROM node_degree")
DEGREE_CENTRALITY_SQL = with_reports(_EDGES + """
SELECT id, CASE WHEN (SELECT count(*) FROM nodes) = 1 THEN 1.0
                ELSE degree / ((SELECT count(*) FROM nodes) - 1) END AS degree_centrality
FROM node_degree
""")
GRAPH_DENSITY_SQL = with_reports(_EDGES + """
SELECT CASE WHEN m = 0 OR n <= 1 THEN 0.0 ELSE 2.0 * m / (n * (n - 1)) END AS density
FROM (SELECT (SELECT count(*) FROM nodes) AS n, (SELECT count(*) FROM edges) AS m)
""")
TOP_CONNECTIONS_SQL = with_reports(_EDGES + """
SELECT CAST(row_number() OVER (ORDER BY weight DESC, source, target) AS INTEGER) AS rank,
       source AS type_1, target AS type_2, weight AS co_occurrences
FROM edges ORDER BY weight DESC, source, target LIMIT 10
""")
TOP_DEGREE_NODES_SQL = with_reports(_EDGES + """
SELECT CAST(row_number() OVER (ORDER BY degree DESC, id) AS INTEGER) AS rank, id, degree
FROM node_degree ORDER BY degree DESC, id LIMIT 10
""")

STREAM_CLEAN_REPORTS_SQL = CLEANED_REPORTS_SQL
STREAM_MONTHLY_COUNTS_SQL = with_reports(
    "SELECT year_month, primary_type, count(*) AS complaint_count FROM r GROUP BY 1, 2"
)
_DISTINCT_UPDATES = "(SELECT DISTINCT ON (update_id) * FROM report_updates ORDER BY update_id)"
_UPDATE_STATE = STATE_SQL
STREAM_LATEST_STATUS_SQL = f"""
SELECT record_id, update_id, CAST(updated_at AS TIMESTAMP) AS updated_at, {_UPDATE_STATE} AS state, count_reopen,
       solve_days, CAST(last_activity AS TIMESTAMP) AS last_activity, update_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, update_id DESC) AS rn,
         count(*) OVER (PARTITION BY record_id) AS update_count
  FROM {_DISTINCT_UPDATES})
WHERE rn = 1
"""

REPORT_UPSERT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({CLEANED_REPORTS_SQL})),
u AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM {_DISTINCT_UPDATES})
  WHERE rn = 1),
m AS (
  SELECT d.record_id, d.type, d.organization, d.comment, d.coords, d.address, d.subdistrict, d.district,
         d.province, d.timestamp, coalesce(u.count_reopen, d.count_reopen) AS count_reopen,
         coalesce(CAST(u.last_activity AS TIMESTAMP), d.last_activity) AS last_activity,
         coalesce(u.state_in_progress, d.state_in_progress) AS state_in_progress,
         coalesce(u.state_waiting, d.state_waiting) AS state_waiting,
         coalesce(u.state_done, d.state_done) AS state_done, d.lon, d.lat,
         coalesce(u.solve_days, d.solve_days) AS solve_days, d.year, d.month, d.day, d.year_month, d.date,
         d.complaint_types, d.num_types, d.primary_type
  FROM d LEFT JOIN u USING (record_id))
SELECT *, {STATE_SQL} AS state FROM m
"""

# The stored copy and the partitioned sink both read back as the cleaned table.
CACHED_LOAD_SQL = CLEANED_REPORTS_SQL
PARQUET_SINK_SQL = CLEANED_REPORTS_SQL
CLEAN_LITE_REPORTS_SQL = CLEANED_LITE_REPORTS_SQL


LIVE_STATUS_BOARD_SQL = f"""
SELECT district, state, count(*) AS complaint_count, count(*) FILTER (WHERE count_reopen > 0) AS reopened_count
FROM ({REPORT_UPSERT_SQL}) WHERE district IS NOT NULL GROUP BY ALL"""


def _row_counts(datasets: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({statement})"
        for name, statement in datasets.items()
    )


DASHBOARD_REFRESH_SQL = _row_counts(
    {
        "headline_metrics": HEADLINE_METRICS_SQL,
        "distinct_periods": DISTINCT_PERIODS_SQL,
        "top_types_k20": _top_types(20),
        "top_types_k10": TOP_TYPES_SQL,
        "monthly_counts": MONTHLY_COUNTS_SQL,
        "top_districts": TOP_DISTRICTS_SQL,
        "state_distribution": STATE_DISTRIBUTION_SQL,
        "solve_time_histogram": SOLVE_TIME_HISTOGRAM_SQL,
    }
)
MAP_EXPORT_SQL = _row_counts(
    {
        "marker_points": MARKER_POINTS_SQL,
        "marker_clusters": MARKER_CLUSTERS_SQL,
        "heat_points": HEAT_POINTS_SQL,
        "density_surface": DENSITY_SURFACE_SQL,
        "timeline_features": TIMELINE_FEATURES_SQL,
        "district_bubbles": DISTRICT_BUBBLES_SQL,
    }
)

_MONTHS = """months AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(timestamp) FROM r)), (SELECT max(timestamp) FROM r),
                                INTERVAL 1 MONTH)) AS month)
"""
DISTRICT_MONTH_MATRIX_SQL = with_reports(f"""
, {_MONTHS}, cells AS (
  SELECT district, strftime(month, '%Y-%m') AS year_month
  FROM (SELECT DISTINCT district FROM r WHERE district IS NOT NULL) CROSS JOIN months)
SELECT district, year_month, count(r.primary_type) AS complaint_count
FROM cells LEFT JOIN r USING (district, year_month) GROUP BY 1, 2
""")
BACKLOG_BY_MONTH_SQL = with_reports(f"""
, {_MONTHS}, spans AS (
  SELECT district, timestamp AS opened_at,
         CASE WHEN state = 'เสร็จสิ้น'
              THEN timestamp + to_microseconds(CAST(greatest(solve_days, 0) * 86400000000 AS BIGINT)) END AS closed_at
  FROM r WHERE district IS NOT NULL AND (state != 'เสร็จสิ้น' OR solve_days IS NOT NULL)),
ends AS (SELECT month, month + INTERVAL 1 MONTH AS next_month FROM months)
SELECT district, strftime(month, '%Y-%m') AS year_month,
       count(*) FILTER (opened_at >= month AND opened_at < next_month) AS opened,
       count(*) FILTER (closed_at >= month AND closed_at < next_month) AS closed,
       count(*) FILTER (opened_at < next_month AND (closed_at IS NULL OR closed_at >= next_month)) AS open_end
FROM spans CROSS JOIN ends GROUP BY district, month
""")
REOPEN_RATE_BY_TYPE_SQL = with_reports("""
SELECT primary_type, year_month, count(*) AS complaint_count, count(*) FILTER (count_reopen > 0) AS reopened_count,
       avg(CASE WHEN count_reopen > 0 THEN 1.0 ELSE 0.0 END) AS reopen_rate
FROM r GROUP BY 1, 2
""")
OFFICE_SCORECARD_SQL = f"""
SELECT office, count(*) AS complaint_count, avg(CAST(done AS DOUBLE)) AS done_share, avg(days) AS avg_solve_days,
       avg(CAST(reopened AS DOUBLE)) AS reopen_rate, count(stars) AS rated_count, avg(stars) AS avg_rating
FROM (
  SELECT unnest(list_distinct(list_filter(
           list_transform(string_split(organization, ','), lambda x: {_strip('x')}), lambda x: x != ''))) AS office,
         {STATE_SQL} = 'เสร็จสิ้น' AS done, {_decimal('solve_days')} AS days,
         coalesce(try_cast(trunc({_decimal('count_reopen')}) AS BIGINT), 0) > 0 AS reopened,
         CASE WHEN star_5 = 1.0 THEN 5 WHEN star_4 = 1.0 THEN 4 WHEN star_3 = 1.0 THEN 3
              WHEN star_2 = 1.0 THEN 2 WHEN star_1 = 1.0 THEN 1 END AS stars
  FROM complaint_reports
  WHERE lat BETWEEN 13.5 AND 14.0 AND lon BETWEEN 100.3 AND 100.9 AND {_instant('timestamp')} IS NOT NULL)
GROUP BY 1
"""
STATUS_HISTORY_SQL = f"""
WITH runs AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY changed_at, update_id)
            - row_number() OVER (PARTITION BY record_id, state ORDER BY changed_at, update_id) AS run
  FROM (SELECT record_id, update_id, CAST(updated_at AS TIMESTAMP) AS changed_at, {STATE_SQL} AS state
        FROM {_DISTINCT_UPDATES})),
periods AS (
  SELECT record_id, state, min(changed_at) AS valid_from, min((changed_at, update_id)) AS start, count(*) AS update_count
  FROM runs GROUP BY record_id, state, run)
SELECT record_id, row_number() OVER by_start AS period, state, valid_from,
       lead(valid_from) OVER by_start AS valid_to, update_count
FROM periods WINDOW by_start AS (PARTITION BY record_id ORDER BY start)
"""
