"""Reference SQL for the writing jobs, in DuckDB's dialect: what each job writes and returns."""

from spotwatt.plans.pipeline_sql import _FILE_PRICES, _READINGS, _SPOT
from spotwatt.plans.uploads_sql import _PARSED

_HOURLY_FROM_FILES = _READINGS + ", " + _FILE_PRICES + """
, hourly AS (SELECT r.meter_id, r.ts_local, r.ts, CAST(year(r.ts_local) AS INTEGER) AS year, r.consumption_kwh,
                    p.price_cents_per_kwh, r.consumption_kwh * (p.price_cents_per_kwh + 0.6) / 100 AS cost_eur
             FROM latest r JOIN file_prices p USING (ts_local) WHERE r.role = 'consumption')
"""

BUILD_HOURLY_COSTS_SQL = _HOURLY_FROM_FILES + "SELECT * FROM hourly"

_HOURLY_FROM_SPOT = _READINGS + ", " + _SPOT + """
, hourly AS (SELECT r.meter_id, r.ts_local, r.ts, CAST(year(r.ts_local) AS INTEGER) AS year, r.consumption_kwh,
                    p.price_cents_per_kwh, r.consumption_kwh * (p.price_cents_per_kwh + 0.6) / 100 AS cost_eur
             FROM latest r JOIN spot p USING (ts_local) WHERE r.role = 'consumption')
"""

REFRESH_YEAR_COSTS_SQL = _HOURLY_FROM_SPOT + """
SELECT * FROM hourly WHERE ts_local >= TIMESTAMP '2025-01-01 00:00:00' AND ts_local < TIMESTAMP '2026-01-01 00:00:00'
"""

ANALYSIS_RUN_SQL = _HOURLY_FROM_SPOT + """
, rep AS (SELECT meter_id, strftime(ts_local, '%Y-%m') AS period, COUNT(*) AS hours, SUM(consumption_kwh) AS total_kwh,
               SUM(cost_eur) AS total_cost_eur, AVG(price_cents_per_kwh) AS avg_price FROM hourly GROUP BY 1, 2
        UNION ALL
        SELECT meter_id, 'total', COUNT(*), SUM(consumption_kwh), SUM(cost_eur), AVG(price_cents_per_kwh)
        FROM hourly GROUP BY 1),
rs AS (SELECT *, 100 * total_cost_eur / NULLIF(total_kwh, 0) AS effective_price,
             total_kwh * 8.5 / 100 AS fixed_cost_eur, total_kwh * 8.5 / 100 - total_cost_eur AS savings_eur
      FROM rep)
SELECT meter_id, period, hours, total_kwh, total_cost_eur, avg_price, effective_price, fixed_cost_eur,
       savings_eur, 100 * savings_eur / NULLIF(fixed_cost_eur, 0) AS savings_percent,
       CASE WHEN period = 'total' THEN (CASE WHEN savings_eur > 0 THEN 'spot' ELSE 'fixed' END)
            WHEN effective_price IS NULL THEN NULL
            WHEN effective_price < 8.5 THEN 'down' ELSE 'up' END AS judgement
FROM rs
"""

_LOCAL_WITH_OFFSET = """strftime(timezone('Europe/Helsinki', "timestamp"), '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN timezone('Europe/Helsinki', "timestamp") - timezone('UTC', "timestamp") = INTERVAL 3 HOUR
               THEN '+0300' ELSE '+0200' END"""


def _round(column: str, digits: int) -> str:
    return f"CAST(round(CAST(CAST({column} AS VARCHAR) AS DECIMAL(38, 18)), {digits}) AS DOUBLE)"


EXPORT_HOURLY_COSTS_CSV_SQL = f"""
SELECT meter_id, {_LOCAL_WITH_OFFSET} AS "timestamp", consumption_kWh, price_cents_per_kWh, cost_euros
FROM stored_costs
"""

EXPORT_HOURLY_COSTS_CSV_ROUNDED_SQL = f"""
SELECT meter_id, {_LOCAL_WITH_OFFSET} AS "timestamp", {_round('consumption_kWh', 3)} AS consumption_kWh,
       {_round('price_cents_per_kWh', 2)} AS price_cents_per_kWh, {_round('cost_euros', 6)} AS cost_euros
FROM stored_costs
"""

EXPORT_PRICE_CSV_SQL = "WITH " + _SPOT + """
SELECT CAST(year(ts_local) AS INTEGER) AS year, strftime(ts_local, '%Y-%m-%dT%H:%M:%S') AS timeStamp,
       price_cents_per_kwh AS value
FROM spot
"""

APPEND_COSTS_LAKE_SQL = _PARSED + """
SELECT meter_id, timezone('UTC', "timestamp") AS ts_time, consumption_kwh, price_cents_per_kwh, cost_eur FROM good
"""

COMPACT_COSTS_LAKE_SQL = _PARSED + """
SELECT strftime(timezone('UTC', landed_at), '%Y-%m') AS run, meter_id, timezone('UTC', "timestamp") AS ts_time,
       consumption_kwh, price_cents_per_kwh, cost_eur FROM good
"""
