"""Reference SQL for the quality jobs, in DuckDB's dialect."""

from spotwatt.plans.jobs_sql import _HOURLY_FROM_SPOT
from spotwatt.plans.pipeline_sql import _READINGS, _SPOT

READING_REVISIONS_SQL = _READINGS + ", " + _SPOT + """
, first AS (SELECT meter_id, ts_local, consumption_kwh AS first_kwh FROM readings WHERE role = 'consumption'
            QUALIFY ROW_NUMBER() OVER (PARTITION BY meter_id, ts_local ORDER BY fetched_at, doc_id, month_pos DESC, pos DESC) = 1),
h AS (SELECT f.*, l.consumption_kwh AS latest_kwh, (price_cents_per_kwh + 0.6) / 100 AS price
      FROM first f JOIN latest l ON l.meter_id = f.meter_id AND l.ts_local = f.ts_local AND l.role = 'consumption'
      JOIN spot p ON p.ts_local = f.ts_local)
SELECT meter_id, strftime(ts_local, '%Y-%m') AS month, COUNT(*) AS hours, COUNT(*) FILTER (WHERE first_kwh <> latest_kwh) AS revised_hours,
       SUM(first_kwh) AS first_kwh, SUM(latest_kwh) AS latest_kwh, SUM(first_kwh * price) AS first_cost_eur,
       SUM(latest_kwh * price) AS latest_cost_eur
FROM h GROUP BY 1, 2
"""

STORED_COSTS_AUDIT_SQL = _HOURLY_FROM_SPOT + """
, b AS (SELECT * FROM hourly QUALIFY ROW_NUMBER() OVER (PARTITION BY meter_id, ts ORDER BY ts_local DESC) = 1),
j AS (SELECT COALESCE(s.meter_id, b.meter_id) AS meter_id, COALESCE(s."timestamp", b.ts) AS ts, s.meter_id IS NOT NULL AS stored,
             b.meter_id IS NOT NULL AS rebuilt, abs(s.consumption_kWh - b.consumption_kwh) AS kwh,
             abs(s.price_cents_per_kWh - b.price_cents_per_kwh) AS price, s.cost_euros, b.cost_eur
      FROM stored_costs s FULL JOIN b ON s.meter_id = b.meter_id AND s."timestamp" = b.ts)
SELECT meter_id, strftime(timezone('Europe/Helsinki', ts), '%Y-%m') AS month, COUNT(*) FILTER (WHERE stored AND rebuilt) AS matched_hours,
       COUNT(*) FILTER (WHERE NOT stored) AS missing_hours, COUNT(*) FILTER (WHERE NOT rebuilt) AS extra_hours,
       COUNT(*) FILTER (WHERE kwh > 0.0005) AS kwh_differs, COUNT(*) FILTER (WHERE price > 0.005) AS price_differs,
       COALESCE(SUM(cost_euros) FILTER (WHERE rebuilt), 0) AS stored_cost_eur,
       COALESCE(SUM(cost_eur) FILTER (WHERE stored), 0) AS rebuilt_cost_eur
FROM j GROUP BY 1, 2
"""
