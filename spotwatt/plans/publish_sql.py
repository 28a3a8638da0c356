"""Reference SQL for the recurring runs, in DuckDB's dialect."""

from spotwatt.plans.jobs_sql import REFRESH_YEAR_COSTS_SQL
from spotwatt.plans.uploads_sql import MERGE_COSTS_SQL


def _measures(page: str, item: str, source: str, measures: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{page}' AS page, meter_id, {item} AS item, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM {source}"
        for m in measures)


DASHBOARD_REFRESH_SQL = f"""
WITH c AS ({REFRESH_YEAR_COSTS_SQL}),
periods AS (SELECT meter_id, strftime(ts_local, '%Y-%m') AS month, * EXCLUDE (meter_id) FROM c
            UNION ALL SELECT meter_id, 'total', * EXCLUDE (meter_id) FROM c),
annual AS (SELECT meter_id, month, SUM(consumption_kwh) AS total_kwh, SUM(cost_eur) AS total_cost_eur,
                  100 * SUM(cost_eur) / NULLIF(SUM(consumption_kwh), 0) AS effective_price,
                  SUM(consumption_kwh) * 8.5 / 100 AS fixed_cost_eur,
                  SUM(consumption_kwh) * 8.5 / 100 - SUM(cost_eur) AS savings_eur,
                  AVG(price_cents_per_kwh) AS avg_price
           FROM periods GROUP BY 1, 2),
totals AS (SELECT * FROM annual WHERE month = 'total'),
peaks AS (SELECT meter_id, strftime(ts_local, '%Y-%m-%dT%H:%M:%S') AS peak_hour, consumption_kwh AS peak_kwh
          FROM c QUALIFY ROW_NUMBER() OVER (PARTITION BY meter_id ORDER BY consumption_kwh DESC, ts_local) = 1),
days AS (SELECT meter_id, CAST(ts_local AS DATE) AS date, SUM(consumption_kwh) AS daily_kwh,
                AVG(price_cents_per_kwh) AS avg_price FROM c GROUP BY 1, 2),
running AS (SELECT *, SUM(daily_kwh) OVER w AS month_to_date_kwh, SUM(avg_price) OVER w AS month_to_date_price
            FROM days WINDOW w AS (PARTITION BY meter_id, month(date) ORDER BY date)),
grid AS (SELECT m.meter_id, w.weekday || '-' || lpad(CAST(h.hour AS VARCHAR), 2, '0') AS cell, w.weekday, h.hour
         FROM (SELECT DISTINCT meter_id FROM c) m, range(7) w(weekday), range(24) h(hour)),
patterns AS (SELECT g.meter_id, g.cell, COALESCE(SUM(consumption_kwh), 0) AS total_kwh, COUNT(c.meter_id) AS samples,
                    COALESCE(AVG(consumption_kwh), 0) AS avg_kwh
             FROM grid g LEFT JOIN c ON c.meter_id = g.meter_id AND isodow(ts_local) - 1 = g.weekday AND hour(ts_local) = g.hour
             GROUP BY 1, 2)
{_measures('overview', "'total'", 'totals', ['total_kwh', 'total_cost_eur', 'avg_price'])}
UNION ALL {_measures('overview', 'peak_hour', 'peaks', ['peak_kwh'])}
UNION ALL {_measures('consumption', 'CAST(date AS VARCHAR)', 'running', ['daily_kwh', 'month_to_date_kwh'])}
UNION ALL {_measures('prices', 'CAST(date AS VARCHAR)', 'running', ['avg_price', 'month_to_date_price'])}
UNION ALL {_measures('patterns', 'cell', 'patterns', ['total_kwh', 'samples', 'avg_kwh'])}
UNION ALL {_measures('annual', 'month', 'annual',
                     ['total_kwh', 'total_cost_eur', 'effective_price', 'fixed_cost_eur', 'savings_eur'])}
"""

WAREHOUSE_CUMULATIVE_REPORT_SQL = f"""
WITH c AS ({MERGE_COSTS_SQL}),
d AS (SELECT meter_id, CAST(timezone('Europe/Helsinki', "timestamp") AS DATE) AS date,
             SUM(consumption_kwh) AS daily_consumption_kwh, AVG(price_cents_per_kwh) AS avg_price_cents_per_kwh,
             SUM(cost_eur) AS total_daily_cost_euros
      FROM c GROUP BY 1, 2)
SELECT *, SUM(daily_consumption_kwh) OVER w AS cumulative_consumption_kwh,
       SUM(total_daily_cost_euros) OVER w AS cumulative_cost_euros
FROM d WINDOW w AS (PARTITION BY meter_id, year(date) ORDER BY date)
"""
