"""Reference SQL for the raw-input jobs, in DuckDB's dialect.

Views carry the landed table names.  DuckDB resolves an ambiguous local hour to
the later offset, so these statements turn a Helsinki wall time into an instant
explicitly: the summer offset (+03:00) when that reading maps back to the same
wall time, otherwise the winter offset (+02:00).  That is the rule the jobs use:
the earlier offset in the repeated autumn hour, the winter offset in the spring gap.
"""

WALL_TIME_REGEX = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
NUMBER_REGEX = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _instant(wall: str) -> str:
    summer = f"timezone('UTC', {wall} - INTERVAL 3 HOUR)"
    winter = f"timezone('UTC', {wall} - INTERVAL 2 HOUR)"
    return f"(CASE WHEN timezone('Europe/Helsinki', {summer}) = {wall} THEN {summer} ELSE {winter} END)"


def _wall(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{WALL_TIME_REGEX}') THEN try_strptime({text}, '%Y-%m-%dT%H:%M:%S') END)"


_ELEMENTS = """
WITH d AS (SELECT DISTINCT ON (doc_id) * FROM meter_documents),
e AS (SELECT doc_id, meter_id, role, year, fetched_at, months,
             UNNEST(range(COALESCE(len(months), 0))) AS month_pos FROM d),
m AS (SELECT doc_id, meter_id, role, year, fetched_at, CAST(month_pos AS INTEGER) AS month_pos,
             months[month_pos + 1] AS m FROM e),
s AS (SELECT *, m.month AS month,
             COALESCE(len(m.hourly_values_netted), 0) > 0 AS netted,
             CASE WHEN COALESCE(len(m.hourly_values_netted), 0) > 0 THEN m.hourly_values_netted
                  WHEN COALESCE(len(m.hourly_values), 0) > 0 THEN m.hourly_values END AS chosen,
             CASE WHEN COALESCE(len(m.hourly_values_netted), 0) > 0 THEN 'netted'
                  WHEN COALESCE(len(m.hourly_values), 0) > 0 THEN 'raw' ELSE 'none' END AS series
      FROM m)
"""


def _readings(series: str) -> str:
    """Readings of one series of the month elements, and the last landed for each hour."""
    return _ELEMENTS + f"""
, r AS (SELECT doc_id, meter_id, role, year, fetched_at, month_pos, month, netted, {series} AS chosen,
               UNNEST(range(COALESCE(len({series}), 0))) AS pos FROM s),
x AS (SELECT doc_id, meter_id, role, year, fetched_at, month_pos, month, CAST(pos AS INTEGER) AS pos,
             chosen[pos + 1] AS rd, netted FROM r),
y AS (SELECT *, CASE WHEN rd.t IS NULL THEN
                     (CASE WHEN month BETWEEN 1 AND 12 THEN make_timestamp(year, month, 1, 0, 0, 0) + to_hours(pos) END)
                     ELSE {_wall('rd.t')} END AS ts_local,
             rd.v / 1000.0 AS consumption_kwh
      FROM x),
readings AS (SELECT * FROM y WHERE ts_local IS NOT NULL AND consumption_kwh IS NOT NULL),
latest AS (SELECT meter_id, role, ts_local, {_instant('ts_local')} AS ts, consumption_kwh, doc_id
           FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY meter_id, role, ts_local
                                              ORDER BY fetched_at DESC, doc_id DESC, month_pos DESC, pos DESC) AS rn
                 FROM readings)
           WHERE rn = 1)
"""


_READINGS = _readings("chosen")

METER_READINGS_SQL = _READINGS + """
SELECT doc_id, meter_id, role, year, month_pos, month, pos, ts_local, consumption_kwh, netted FROM readings
"""

CHOSEN_SERIES_SQL = _ELEMENTS + """
SELECT doc_id, meter_id, role, year, month_pos, month, series,
       CAST(COALESCE(len(chosen), 0) AS INTEGER) AS readings
FROM s
"""

LATEST_READINGS_SQL = _READINGS + """
SELECT meter_id, role, ts_local, ts, consumption_kwh, doc_id FROM latest
"""

PRODUCTION_MONTHLY_ENERGY_SQL = _READINGS + """
SELECT meter_id, strftime(ts_local, '%Y-%m') AS month, COUNT(*) AS hours, SUM(consumption_kwh) AS total_kwh,
       MIN(ts_local) AS first_ts_local, MAX(ts_local) AS last_ts_local
FROM latest WHERE role = 'production' GROUP BY 1, 2
"""

NETTED_SHARE_SQL = _READINGS + """
, nl AS (SELECT meter_id, ts_local, netted, consumption_kwh
         FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY meter_id, ts_local
                                            ORDER BY fetched_at DESC, doc_id DESC, month_pos DESC, pos DESC) AS rn
               FROM readings WHERE role = 'consumption')
         WHERE rn = 1)
SELECT meter_id, strftime(ts_local, '%Y-%m') AS month, COUNT(*) AS hours,
       COUNT(*) FILTER (WHERE netted) AS netted_hours,
       SUM(consumption_kwh) FILTER (WHERE netted) AS netted_kwh, SUM(consumption_kwh) AS total_kwh,
       COUNT(*) FILTER (WHERE netted) / COUNT(*) AS netted_share
FROM nl GROUP BY 1, 2
"""

FETCH_COVERAGE_LOG_SQL = _ELEMENTS + """
SELECT doc_id, meter_id, role, year, month_pos, month, CAST(len(m.hourly_values) AS INTEGER) AS readings,
       m.hourly_values[1].t AS first_t, m.hourly_values[-1].t AS last_t,
       SUM(len(m.hourly_values)) OVER (PARTITION BY doc_id) AS document_readings
FROM s WHERE COALESCE(len(m.hourly_values), 0) > 0
"""

_SPOT = f"""
spot AS (
  SELECT ts_local, {_instant('ts_local')} AS ts,
         CAST(round(CAST(CAST(value AS VARCHAR) AS DECIMAL(30, 12)) * 1.255, 2) AS DOUBLE) AS price_cents_per_kwh,
         fetch_id
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ts_local ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
        FROM (SELECT fetch_id, fetched_at, pos, {_wall('timeStamp')} AS ts_local, value FROM spot_feed
              WHERE value IS NOT NULL AND NOT isnan(value))
        WHERE ts_local IS NOT NULL)
  WHERE rn = 1)
"""

SPOT_PRICES_WITH_VAT_SQL = "WITH " + _SPOT + """
SELECT ts_local, ts, price_cents_per_kwh, fetch_id FROM spot
"""

_FILE_PRICES = f"""
h AS (SELECT file_name, landed_at, string_split(line, ';') AS header FROM price_csv_lines WHERE line_no = 0),
b AS (SELECT l.file_name, l.landed_at, l.line_no, string_split(l.line, ';') AS fields, h.header
      FROM price_csv_lines l JOIN h USING (file_name, landed_at) WHERE l.line_no > 0 AND l.line <> ''),
p AS (SELECT file_name, landed_at, line_no,
             fields[list_position(header, 'timeStamp')] AS ts_text,
             replace(regexp_replace(fields[list_position(header, 'value')], '^\\s+|\\s+$', '', 'g'), ',', '.') AS v_text
      FROM b
      WHERE len(fields) = len(header) AND COALESCE(list_position(header, 'timeStamp'), 0) > 0
        AND COALESCE(list_position(header, 'value'), 0) > 0),
q AS (SELECT file_name, landed_at, line_no, {_wall('ts_text')} AS ts_local,
             CASE WHEN regexp_full_match(v_text, '{NUMBER_REGEX}') THEN CAST(v_text AS DOUBLE) END AS price
      FROM p),
file_prices AS (
  SELECT ts_local, price AS price_cents_per_kwh, file_name, line_no
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ts_local ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
        FROM q WHERE ts_local IS NOT NULL AND price IS NOT NULL AND isfinite(price))
  WHERE rn = 1)
"""

PRICE_FILE_VALUES_SQL = "WITH " + _FILE_PRICES + """
SELECT ts_local, price_cents_per_kwh, file_name, line_no FROM file_prices
"""

PRICE_FILE_DRIFT_SQL = "WITH " + _FILE_PRICES + ", " + _SPOT + """
SELECT f.ts_local, f.price_cents_per_kwh AS file_price, s.price_cents_per_kwh AS feed_price,
       f.price_cents_per_kwh - s.price_cents_per_kwh AS difference,
       abs(f.price_cents_per_kwh - s.price_cents_per_kwh) < 0.005 AS matches, f.file_name, s.fetch_id
FROM file_prices f JOIN spot s USING (ts_local)
"""

_PRICED = _READINGS + ", " + _FILE_PRICES + """
, priced AS (SELECT r.meter_id, r.ts_local, r.ts, r.consumption_kwh, p.price_cents_per_kwh
             FROM latest r JOIN file_prices p USING (ts_local) WHERE r.role = 'consumption')
"""

PRICED_READINGS_SQL = _PRICED + """
SELECT meter_id, ts_local, ts, consumption_kwh, price_cents_per_kwh FROM priced
"""

COMBINE_EXTENTS_SQL = _READINGS + ", " + _FILE_PRICES + """
SELECT 'readings' AS series, meter_id, COUNT(*) AS records, MIN(ts_local) AS first_ts_local,
       MAX(ts_local) AS last_ts_local
FROM latest WHERE role = 'consumption' GROUP BY meter_id
UNION ALL
SELECT 'prices', NULL, COUNT(*), MIN(ts_local), MAX(ts_local) FROM file_prices
"""

# The hour that the clock skips on the last Sunday of March.
_SKIPPED = "(month(ts_local) = 3 AND day(ts_local) >= 25 AND isodow(ts_local) = 7 AND hour(ts_local) = 3)"

MISSING_COST_HOURS_SQL = _READINGS + ", " + _FILE_PRICES + f"""
, read AS (SELECT meter_id, ts_local FROM latest
           WHERE role = 'consumption' AND date_trunc('hour', ts_local) = ts_local AND NOT {_SKIPPED}),
every AS (SELECT meter_id, UNNEST(generate_series(MIN(ts_local), MAX(ts_local), INTERVAL 1 HOUR)) AS ts_local
          FROM read GROUP BY meter_id),
expected AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY meter_id ORDER BY ts_local) AS n FROM every WHERE NOT {_SKIPPED}),
judged AS (SELECT e.meter_id, e.ts_local, e.n,
                  CASE WHEN r.ts_local IS NULL THEN 'reading' WHEN p.ts_local IS NULL THEN 'price' END AS cause
           FROM expected e LEFT JOIN read r ON r.meter_id = e.meter_id AND r.ts_local = e.ts_local
                           LEFT JOIN file_prices p ON p.ts_local = e.ts_local),
runs AS (SELECT *, n - ROW_NUMBER() OVER (PARTITION BY meter_id, cause ORDER BY n) AS run FROM judged WHERE cause IS NOT NULL)
SELECT meter_id, MIN(ts_local) AS first_ts_local, MAX(ts_local) AS last_ts_local, COUNT(*) AS hours, cause
FROM runs GROUP BY meter_id, cause, run
"""

COMPLETE_HOURLY_COSTS_SQL = _READINGS + ", " + _FILE_PRICES + f"""
, read AS (SELECT meter_id, ts_local, consumption_kwh FROM latest
           WHERE role = 'consumption' AND date_trunc('hour', ts_local) = ts_local AND NOT {_SKIPPED}),
every AS (SELECT meter_id, UNNEST(generate_series(MIN(ts_local), MAX(ts_local), INTERVAL 1 HOUR)) AS ts_local
          FROM read GROUP BY meter_id),
near AS (SELECT e.meter_id, e.ts_local, r.consumption_kwh AS kwh,
                LAST_VALUE(r.consumption_kwh IGNORE NULLS) OVER (slot ROWS UNBOUNDED PRECEDING) AS before,
                FIRST_VALUE(r.consumption_kwh IGNORE NULLS) OVER (slot ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS after
         FROM every e LEFT JOIN read r ON r.meter_id = e.meter_id AND r.ts_local = e.ts_local
         WINDOW slot AS (PARTITION BY e.meter_id, isodow(e.ts_local), hour(e.ts_local) ORDER BY e.ts_local)),
filled AS (SELECT meter_id, ts_local, kwh IS NULL AS estimated,
                  COALESCE(kwh, (before + after) / 2, before, after) AS consumption_kwh FROM near WHERE NOT {_SKIPPED})
SELECT f.*, price_cents_per_kwh, consumption_kwh * (price_cents_per_kwh + 0.6) / 100 AS cost_eur
FROM filled f LEFT JOIN file_prices p ON p.ts_local = f.ts_local
"""

_APART = "list_transform(centres, lambda c: list_distance(c, shape))"

# Moves centres to the mean of their nearest shapes until they stay, from 50 different starts, of which the tightest counts.
# Groups are numbered by their centres here; the job may number them otherwise, or find others that are nearly as tight.
LOAD_SHAPE_GROUPS_SQL = f"""
WITH RECURSIVE hourly AS (
  {_READINGS} SELECT meter_id, hour(ts_local) AS hour, AVG(consumption_kwh) AS mean, SUM(consumption_kwh) AS kwh, COUNT(*) AS n
  FROM latest WHERE role = 'consumption' GROUP BY 1, 2),
shapes AS MATERIALIZED (
  SELECT meter_id, list(mean / total ORDER BY hour) AS shape, SUM(kwh) / SUM(n) AS mean_kwh
  FROM (SELECT *, SUM(mean) OVER (PARTITION BY meter_id) AS total FROM hourly) WHERE total > 0 GROUP BY 1 HAVING COUNT(*) = 24),
tries AS (
  SELECT start, list(shape ORDER BY md5(concat(start, CAST(shape AS VARCHAR))))[:4] AS centres
  FROM (SELECT DISTINCT shape FROM shapes), range(50) AS s(start) GROUP BY 1
  UNION
  SELECT start, list(centre ORDER BY centre) FROM (
    SELECT start, near, list(mean ORDER BY hour) AS centre FROM (
      SELECT start, near, hour, round(AVG(shape[hour]), 12) AS mean
      FROM (SELECT start, shape, list_position({_APART}, list_min({_APART})) AS near FROM tries, shapes), range(1, 25) AS h(hour)
      GROUP BY 1, 2, 3) GROUP BY 1, 2) GROUP BY 1),
best AS (SELECT centres FROM tries, shapes GROUP BY start, centres ORDER BY len(centres) DESC, SUM(list_min({_APART}) ** 2) LIMIT 1),
grouped AS (SELECT meter_id, mean_kwh, list_min({_APART}) AS distance,
                   CAST(list_position({_APART}, list_min({_APART})) AS INTEGER) AS group_id FROM shapes, best)
SELECT meter_id, group_id, distance, mean_kwh, MEDIAN(mean_kwh) OVER (PARTITION BY group_id) AS group_median_kwh FROM grouped
"""

_INTERVAL_REGEX = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})"

_INTERVALS = f"""
iv AS (SELECT fetch_id, fetched_at, CAST(i AS INTEGER) AS pos,
              CASE WHEN regexp_full_match(prices[i + 1].startDate, '{_INTERVAL_REGEX}')
                   THEN try_cast(prices[i + 1].startDate AS TIMESTAMPTZ) END AS start_ts,
              CASE WHEN regexp_full_match(prices[i + 1].endDate, '{_INTERVAL_REGEX}')
                   THEN try_cast(prices[i + 1].endDate AS TIMESTAMPTZ) END AS end_ts,
              prices[i + 1].price AS price
       FROM (SELECT fetch_id, fetched_at, prices, UNNEST(range(COALESCE(len(prices), 0))) AS i
             FROM price_intervals))
"""

PRICE_INTERVAL_ROWS_SQL = "WITH " + _INTERVALS + """
SELECT fetch_id, fetched_at, pos, start_ts, end_ts, price FROM iv
"""

CURRENT_SPOT_PRICE_SQL = "WITH " + _INTERVALS + """
, probes AS (SELECT DISTINCT doc_id, fetched_at FROM meter_documents),
resp AS (SELECT p.doc_id, p.fetched_at, r.fetch_id,
                ROW_NUMBER() OVER (PARTITION BY p.doc_id ORDER BY r.fetched_at DESC NULLS LAST, r.fetch_id DESC) AS rn
         FROM probes p LEFT JOIN price_intervals r ON r.fetched_at <= p.fetched_at),
chosen AS (SELECT doc_id, fetched_at, fetch_id FROM resp WHERE rn = 1),
hit AS (SELECT c.doc_id, iv.price, ROW_NUMBER() OVER (PARTITION BY c.doc_id ORDER BY iv.pos) AS rn
        FROM chosen c JOIN iv ON iv.fetch_id = c.fetch_id AND iv.start_ts <= c.fetched_at AND c.fetched_at < iv.end_ts)
SELECT c.doc_id, c.fetched_at, c.fetch_id, h.price
FROM chosen c LEFT JOIN (SELECT doc_id, price FROM hit WHERE rn = 1) h USING (doc_id)
"""
