"""Reference SQL for the cost-upload and customer jobs, in DuckDB's dialect."""

from spotwatt.plans.pipeline_sql import _READINGS, _SPOT, _readings

INSTANT_REGEX = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:?\d{2})"
NUMBER_REGEX = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def _number(field: str) -> str:
    return (f"(CASE WHEN regexp_full_match({field}, '{NUMBER_REGEX}') AND isfinite(TRY_CAST({field} AS DOUBLE)) "
            f"THEN TRY_CAST({field} AS DOUBLE) END)")


_PARSED = f"""
WITH s AS (SELECT file_name, line_no, meter_id, landed_at, string_split(line, ',') AS f
           FROM cost_csv_lines WHERE line_no > 0 AND line <> ''),
t AS (SELECT file_name, line_no, meter_id, landed_at, len(f) = 4 AS four,
             CASE WHEN regexp_full_match(f[1], '{INSTANT_REGEX}')
                  THEN TRY_CAST(regexp_replace(f[1], '([+-]\\d{{2}})(\\d{{2}})$', '\\1:\\2') AS TIMESTAMPTZ) END AS "timestamp",
             {_number('f[2]')} AS consumption_kwh, {_number('f[3]')} AS price_cents_per_kwh,
             {_number('f[4]')} AS cost_eur
      FROM s),
parsed AS (SELECT *, COALESCE(four AND "timestamp" IS NOT NULL AND consumption_kwh IS NOT NULL
                              AND price_cents_per_kwh IS NOT NULL AND cost_eur IS NOT NULL, false) AS valid
           FROM t),
good AS (SELECT file_name, line_no, meter_id, landed_at, "timestamp", consumption_kwh, price_cents_per_kwh, cost_eur
         FROM parsed WHERE file_name NOT IN (SELECT file_name FROM parsed WHERE NOT valid))
"""

COST_UPLOAD_ROWS_SQL = _PARSED + "SELECT * FROM good"

VALID_COST_ROWS_SQL = _PARSED + """
SELECT file_name, line_no, meter_id, landed_at, "timestamp", consumption_kwh, price_cents_per_kwh, cost_eur
FROM parsed WHERE valid
"""

REJECTED_COST_FILES_SQL = _PARSED + """
SELECT file_name, MIN(meter_id) AS meter_id, MIN(landed_at) AS landed_at, COUNT(*) AS data_lines,
       COUNT(*) FILTER (WHERE NOT valid) AS bad_lines, MIN(line_no) FILTER (WHERE NOT valid) AS first_bad_line
FROM parsed GROUP BY file_name HAVING COUNT(*) FILTER (WHERE NOT valid) > 0
"""

MERGE_COSTS_SQL = _PARSED + """
, w AS (SELECT meter_id, "timestamp", consumption_kwh, price_cents_per_kwh, cost_eur
        FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY meter_id, "timestamp"
                                           ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn FROM good)
        WHERE rn = 1)
SELECT meter_id, "timestamp", consumption_kWh AS consumption_kwh, price_cents_per_kWh AS price_cents_per_kwh,
       cost_euros AS cost_eur
FROM stored_costs s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.meter_id = s.meter_id AND w."timestamp" = s."timestamp")
UNION ALL
SELECT * FROM w
"""


UPLOAD_CHANGE_LOG_SQL = _PARSED + """
, v AS (SELECT * FROM good QUALIFY ROW_NUMBER() OVER (PARTITION BY file_name, "timestamp" ORDER BY line_no DESC) = 1),
held AS (SELECT v.*, s.meter_id IS NOT NULL AS stored, ROW_NUMBER() OVER w > 1 AS again,
                CASE WHEN ROW_NUMBER() OVER w > 1 THEN LAG(v.consumption_kwh) OVER w ELSE s.consumption_kWh END AS held_kwh,
                CASE WHEN ROW_NUMBER() OVER w > 1 THEN LAG(v.price_cents_per_kwh) OVER w ELSE s.price_cents_per_kWh END AS held_price,
                CASE WHEN ROW_NUMBER() OVER w > 1 THEN LAG(v.cost_eur) OVER w ELSE s.cost_euros END AS held_cost
         FROM v LEFT JOIN stored_costs s ON s.meter_id = v.meter_id AND s."timestamp" = v."timestamp"
         WINDOW w AS (PARTITION BY v.meter_id, v."timestamp" ORDER BY v.landed_at, v.file_name)),
j AS (SELECT *, NOT stored AND NOT again AS is_new,
             consumption_kwh = held_kwh AND price_cents_per_kwh = held_price AND cost_eur = held_cost AS same FROM held)
SELECT file_name, ANY_VALUE(meter_id) AS meter_id, ANY_VALUE(landed_at) AS landed_at, COUNT(*) AS hours,
       COUNT(*) FILTER (WHERE is_new) AS new_hours, COUNT(*) FILTER (WHERE NOT is_new AND NOT same) AS changed_hours,
       COUNT(*) FILTER (WHERE NOT is_new AND same) AS unchanged_hours,
       SUM(cost_eur - COALESCE(held_cost, 0)) AS cost_change_eur
FROM j GROUP BY file_name
"""


def _points(consumption_match: str) -> str:
    return f"""
WITH e AS (SELECT response_id, fetched_at, UNNEST(map_keys(customer_datas)) AS customer_id,
                  UNNEST(map_values(customer_datas)) AS entry
           FROM customer_metadata),
r AS (SELECT customer_id, response_id, fetched_at,
             list_filter(entry.meteringpoints, lambda p: {consumption_match})[-1].gsrn AS consumption_meter_id,
             list_filter(entry.meteringpoints, lambda p: p.device.name = 'Tuotannon virtuaalilaite')[-1].gsrn
               AS production_meter_id
      FROM e),
points AS (SELECT customer_id, response_id, consumption_meter_id, production_meter_id
           FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY fetched_at DESC, response_id DESC) AS rn
                 FROM r)
           WHERE rn = 1)
"""


METERING_POINTS_SQL = _points("p.type = 'kulutus'") + "SELECT * FROM points"

METERING_POINTS_BY_DESCRIPTION_SQL = _points(
    "p.additional_information = 'Liittymällä tuotannon käyttöpaikka.'") + "SELECT * FROM points"

CUSTOMER_CONTRACT_VERDICTS_SQL = _points("p.type = 'kulutus'") + """
, t AS (SELECT meter_id, SUM(consumption_kWh) AS total_kwh, SUM(cost_euros) AS total_cost_eur
        FROM stored_costs GROUP BY 1)
SELECT p.customer_id, t.meter_id, t.total_kwh, t.total_cost_eur, t.total_kwh * 8.5 / 100 AS fixed_cost_eur,
       t.total_kwh * 8.5 / 100 - t.total_cost_eur AS savings_eur,
       CASE WHEN t.total_kwh * 8.5 / 100 - t.total_cost_eur > 0 THEN 'spot' ELSE 'fixed' END AS verdict
FROM points p JOIN t ON t.meter_id = p.consumption_meter_id
"""

HOUSEHOLD_SOLAR_REPORT_SQL = f"""
WITH points AS ({METERING_POINTS_SQL}),
net AS ({_READINGS} SELECT * FROM latest),
gross AS ({_readings("m.hourly_values")} SELECT * FROM latest WHERE role = 'consumption'),
{_SPOT},
hours AS (SELECT n.meter_id, strftime(n.ts_local, '%Y-%m') AS month, n.consumption_kwh AS net_kwh,
                 g.consumption_kwh AS gross_kwh, (s.price_cents_per_kwh + 0.6) / 100 AS eur_per_kwh
          FROM net n JOIN gross g ON g.meter_id = n.meter_id AND g.ts_local = n.ts_local
                     JOIN spot s ON s.ts_local = n.ts_local
          WHERE n.role = 'consumption'),
produced AS (SELECT meter_id, strftime(ts_local, '%Y-%m') AS month, SUM(consumption_kwh) AS kwh
             FROM net WHERE role = 'production' GROUP BY 1, 2)
SELECT p.customer_id, h.month, COUNT(*) AS hours, SUM(gross_kwh) AS gross_kwh, SUM(net_kwh) AS net_kwh,
       SUM(net_kwh * eur_per_kwh) AS net_cost_eur, SUM((gross_kwh - net_kwh) * eur_per_kwh) AS saved_eur,
       ANY_VALUE(x.kwh) AS produced_kwh
FROM points p JOIN hours h ON h.meter_id = p.consumption_meter_id
     LEFT JOIN produced x ON x.meter_id = p.production_meter_id AND x.month = h.month
WHERE p.production_meter_id IS NOT NULL
GROUP BY 1, 2
"""


def _state(**values: str) -> str:
    """A struct that serves both as an hour's input and as the battery's state and sums after an hour."""
    fields = ("change", "price", "level", "charged", "discharged", "saved")
    return "{" + ", ".join(f"'{name}': CAST({values.get(name, '0')} AS DOUBLE)" for name in fields) + "}"


_LEVEL = "least(10, greatest(0, r.level + h.change))"
_FALL = f"greatest(0, r.level - {_LEVEL})"
_AFTER_HOUR = _state(level=_LEVEL, charged=f"r.charged + greatest(0, {_LEVEL} - r.level)", discharged=f"r.discharged + {_FALL}",
                     saved=f"r.saved + {_FALL} * h.price")

# Goes month by month, as each month starts with the level that the one before it left.
HOME_BATTERY_SAVINGS_SQL = f"""
WITH RECURSIVE points AS ({METERING_POINTS_SQL}),
net AS ({_READINGS} SELECT * FROM latest WHERE role = 'production'),
gross AS ({_readings("m.hourly_values")} SELECT * FROM latest WHERE role = 'consumption'),
{_SPOT},
hours AS (SELECT p.customer_id, strftime(g.ts_local, '%Y-%m') AS month, g.ts_local,
                 {_state(change="n.consumption_kwh - g.consumption_kwh", price="(s.price_cents_per_kwh + 0.6) / 100")} AS h
          FROM points p JOIN gross g ON g.meter_id = p.consumption_meter_id
               JOIN net n ON n.meter_id = p.production_meter_id AND n.ts_local = g.ts_local
               JOIN spot s ON s.ts_local = g.ts_local),
monthly AS (SELECT customer_id, month, list(h ORDER BY ts_local) AS hours FROM hours GROUP BY 1, 2),
months AS MATERIALIZED (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY month) AS n FROM monthly),
walk AS (SELECT customer_id, CAST(NULL AS VARCHAR) AS month, n - 1 AS n, CAST(0 AS BIGINT) AS hours, {_state()} AS run
         FROM months WHERE n = 1
         UNION ALL
         SELECT m.customer_id, m.month, m.n, len(m.hours),
                list_reduce(m.hours, lambda r, h: {_AFTER_HOUR}, {_state(level="w.run.level")})
         FROM walk w JOIN months m ON m.customer_id = w.customer_id AND m.n = w.n + 1)
SELECT customer_id, month, hours, round(run.charged, 8) AS charged_kwh, round(run.discharged, 8) AS discharged_kwh,
       round(run.saved, 8) AS saved_eur, round(run.level, 8) AS level_kwh
FROM walk WHERE n > 0
"""
