"""Reference SQL for the stored-cost reports, in DuckDB's dialect.

Each constant states, over a view ``stored_costs`` with the landed columns, what
the job of the same name in :mod:`spotwatt.plans.stored` returns.  The tests run
both and compare them row by row.
"""

from spotwatt.plans.pipeline_sql import _INTERVALS

_COSTS = """
WITH c AS (
  SELECT meter_id, "timestamp" AS ts, timezone('Europe/Helsinki', "timestamp") AS ts_local,
         consumption_kWh AS kwh, price_cents_per_kWh AS price, cost_euros AS cost
  FROM stored_costs)
"""

DAILY_SUMMARY_SQL = _COSTS + """
SELECT meter_id, CAST(ts_local AS DATE) AS date, COUNT(*) AS hours,
       SUM(kwh) AS total_kwh, SUM(cost) AS total_cost_eur
FROM c GROUP BY 1, 2
"""

DAILY_SUMMARY_UTC_SQL = _COSTS + """
SELECT meter_id, CAST(timezone('UTC', ts) AS DATE) AS date, COUNT(*) AS hours,
       SUM(kwh) AS total_kwh, SUM(cost) AS total_cost_eur
FROM c GROUP BY 1, 2
"""

DAILY_AVERAGE_PRICE_SQL = _COSTS + """
SELECT meter_id, CAST(ts_local AS DATE) AS date, COUNT(*) AS hours, AVG(price) AS avg_price
FROM c GROUP BY 1, 2
"""

MONTH_TO_DATE_CONSUMPTION_SQL = _COSTS + """
, d AS (SELECT meter_id, CAST(ts_local AS DATE) AS date, SUM(kwh) AS daily_kwh FROM c GROUP BY 1, 2)
SELECT meter_id, date, daily_kwh,
       SUM(daily_kwh) OVER (PARTITION BY meter_id, strftime(date, '%Y-%m') ORDER BY date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date_kwh
FROM d
"""

MONTH_TO_DATE_PRICE_SQL = _COSTS + """
, d AS (SELECT meter_id, CAST(ts_local AS DATE) AS date, AVG(price) AS avg_price FROM c GROUP BY 1, 2)
SELECT meter_id, date, avg_price,
       SUM(avg_price) OVER (PARTITION BY meter_id, strftime(date, '%Y-%m') ORDER BY date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS month_to_date_price
FROM d
"""

YEAR_TO_DATE_VIEW_SQL = _COSTS + """
, d AS (SELECT meter_id, CAST(ts_local AS DATE) AS date, SUM(kwh) AS daily_consumption_kwh,
               AVG(price) AS avg_price_cents_per_kwh, SUM(cost) AS total_daily_cost_euros
        FROM c GROUP BY 1, 2)
SELECT meter_id, date, daily_consumption_kwh, avg_price_cents_per_kwh, total_daily_cost_euros,
       SUM(daily_consumption_kwh) OVER w AS cumulative_consumption_kwh,
       SUM(total_daily_cost_euros) OVER w AS cumulative_cost_euros
FROM d
WINDOW w AS (PARTITION BY meter_id, year(date) ORDER BY date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

HOURLY_PROFILE_SQL = _COSTS + """
SELECT meter_id, CAST(hour(ts_local) AS INTEGER) AS hour, COUNT(*) AS samples, AVG(kwh) AS avg_kwh
FROM c GROUP BY 1, 2
"""

HOURLY_PROFILE_UTC_SQL = _COSTS + """
SELECT meter_id, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, COUNT(*) AS samples,
       AVG(kwh) AS avg_kwh
FROM c GROUP BY 1, 2
"""

FLEET_HOURLY_PROFILE_SQL = _COSTS + """
SELECT CAST(hour(ts_local) AS INTEGER) AS hour, COUNT(*) AS samples,
       COUNT(DISTINCT meter_id) AS meters, SUM(kwh) AS total_kwh, SUM(kwh) / COUNT(*) AS avg_kwh
FROM c GROUP BY 1
"""

WEEKDAY_HOUR_GRID_SQL = _COSTS + """
, cells AS (SELECT meter_id, CAST(isodow(ts_local) - 1 AS INTEGER) AS weekday,
                   CAST(hour(ts_local) AS INTEGER) AS hour, SUM(kwh) AS total_kwh, COUNT(*) AS samples
            FROM c GROUP BY 1, 2, 3),
grid AS (SELECT m.meter_id, CAST(w.weekday AS INTEGER) AS weekday, CAST(h.hour AS INTEGER) AS hour
         FROM (SELECT DISTINCT meter_id FROM c) m, range(7) w(weekday), range(24) h(hour))
SELECT g.meter_id, g.weekday, g.hour, COALESCE(x.total_kwh, 0.0) AS total_kwh,
       COALESCE(x.samples, 0) AS samples,
       CASE WHEN x.samples > 0 THEN x.total_kwh / x.samples ELSE 0.0 END AS avg_kwh
FROM grid g LEFT JOIN cells x USING (meter_id, weekday, hour)
"""

WEEKDAY_HOUR_PIVOT_SQL = _COSTS + """
, cells AS (SELECT meter_id, CAST(isodow(ts_local) - 1 AS INTEGER) AS weekday,
                   CAST(hour(ts_local) AS INTEGER) AS hour, AVG(kwh) AS avg_kwh
            FROM c GROUP BY 1, 2, 3),
days AS (SELECT m.meter_id, CAST(w.weekday AS INTEGER) AS weekday
         FROM (SELECT DISTINCT meter_id FROM c) m, range(7) w(weekday))
SELECT d.meter_id, d.weekday,
       ['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][d.weekday + 1] AS day_name,
""" + ",\n".join(
    f"       MAX(CASE WHEN x.hour = {h} THEN x.avg_kwh END) AS h{h}" for h in range(24)
) + """
FROM days d LEFT JOIN cells x USING (meter_id, weekday)
GROUP BY 1, 2, 3
"""

PEAK_USAGE_SQL = _COSTS + """
SELECT meter_id, kwh AS peak_kwh, ts AS peak_timestamp, ts_local AS peak_local
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY meter_id ORDER BY kwh DESC, ts ASC) AS rn FROM c)
WHERE rn = 1
"""

LAST_HOURS_SQL = """
SELECT meter_id, CAST(rn AS INTEGER) AS rank, "timestamp", consumption_kWh, price_cents_per_kWh, cost_euros
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY meter_id ORDER BY "timestamp" DESC) AS rn
      FROM stored_costs)
WHERE rn <= 5
"""

OVERVIEW_DASHBOARD_SQL = _COSTS + """
, p AS (SELECT meter_id, kwh AS peak_kwh, ts AS peak_timestamp
        FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY meter_id ORDER BY kwh DESC, ts ASC) AS rn FROM c)
        WHERE rn = 1)
SELECT meter_id, COUNT(*) AS hours, SUM(kwh) AS total_kwh, SUM(cost) AS total_cost_eur,
       AVG(price) AS avg_price, 100 * SUM(cost) / NULLIF(SUM(kwh), 0) AS effective_price,
       ANY_VALUE(p.peak_kwh) AS peak_kwh, ANY_VALUE(p.peak_timestamp) AS peak_timestamp
FROM c JOIN p USING (meter_id) GROUP BY meter_id
"""

LAST_DAYS_COSTS_SQL = """
SELECT * FROM stored_costs
WHERE "timestamp" >= timezone('Europe/Helsinki', TIMESTAMP '2025-12-02 00:00:00')
"""

COSTS_FOR_YEAR_SQL = """
SELECT * FROM stored_costs
WHERE "timestamp" >= timezone('Europe/Helsinki', TIMESTAMP '2024-01-01 00:00:00')
  AND "timestamp" < timezone('Europe/Helsinki', TIMESTAMP '2025-01-01 00:00:00')
"""

PRICE_CONSUMPTION_POINTS_SQL = """
SELECT meter_id, "timestamp", price_cents_per_kWh AS price_cents_per_kwh, consumption_kWh AS consumption_kwh
FROM stored_costs
"""

HOURLY_COSTS_CALENDAR_SQL = _COSTS + """
SELECT meter_id, ts AS "timestamp", ts_local, CAST(year(ts_local) AS INTEGER) AS year,
       strftime(ts_local, '%Y-%m') AS month, CAST(ts_local AS DATE) AS date,
       CAST(hour(ts_local) AS INTEGER) AS hour, CAST(isodow(ts_local) - 1 AS INTEGER) AS weekday,
       dayname(ts_local) AS day_name
FROM c
"""

_MONTHLY = _COSTS + """
, m AS (SELECT meter_id, strftime(ts_local, '%Y-%m') AS month, COUNT(*) AS hours, SUM(kwh) AS total_kwh,
               SUM(cost) AS total_cost_eur, AVG(price) AS avg_price,
               COUNT(DISTINCT CAST(ts_local AS DATE)) AS days
        FROM c GROUP BY 1, 2),
pm AS (SELECT meter_id, AVG(price) AS period_avg_price FROM c GROUP BY 1)
"""

EXTENDED_MONTHLY_REPORT_SQL = _MONTHLY + """
SELECT meter_id, month, hours, total_kwh, total_cost_eur, avg_price, total_kwh / days AS kwh_per_day,
       100 * total_cost_eur / NULLIF(total_kwh, 0) AS effective_price,
       total_kwh * 8.5 / 100 AS fixed_cost_eur, total_kwh * 8.5 / 100 - total_cost_eur AS savings_eur,
       total_kwh * period_avg_price / 100 AS cost_at_period_mean_eur,
       CASE WHEN avg_price < 8.5 THEN 'down' ELSE 'up' END AS trend
FROM m JOIN pm USING (meter_id)
"""

PERIOD_TOTALS_SQL = _COSTS + """
SELECT meter_id, COUNT(*) AS hours, SUM(kwh) AS total_kwh, SUM(cost) AS total_cost_eur,
       AVG(price) AS avg_price, SUM(kwh) * AVG(price) / 100 AS cost_at_avg_price_eur
FROM c GROUP BY 1
"""

MONTHLY_SUMMARY_SQL = _MONTHLY + """
SELECT meter_id, month, hours, total_kwh, total_cost_eur FROM m
"""

MONTHLY_AVERAGES_SQL = _MONTHLY + """
SELECT meter_id, month, avg_price, CAST(days AS INTEGER) AS days_with_data, total_kwh / days AS kwh_per_day
FROM m
"""

MONTHLY_EFFECTIVE_PRICE_SQL = _MONTHLY + """
SELECT meter_id, month, total_kwh, total_cost_eur,
       100 * total_cost_eur / NULLIF(total_kwh, 0) AS effective_price
FROM m
"""

COMPARE_CONTRACTS_SQL = _COSTS + """
, t AS (SELECT meter_id, SUM(kwh) AS total_kwh, SUM(cost) AS total_cost_eur FROM c GROUP BY 1)
SELECT meter_id, total_kwh, total_cost_eur, 100 * total_cost_eur / NULLIF(total_kwh, 0) AS effective_price,
       total_kwh * 8.5 / 100 AS fixed_cost_eur, total_kwh * 8.5 / 100 - total_cost_eur AS savings_eur,
       100 * (total_kwh * 8.5 / 100 - total_cost_eur) / NULLIF(total_kwh * 8.5 / 100, 0) AS savings_percent,
       CASE WHEN total_kwh * 8.5 / 100 - total_cost_eur > 0 THEN 'spot' ELSE 'fixed' END AS verdict
FROM t
"""

MONTHLY_COMPARISON_SQL = _MONTHLY + """
SELECT meter_id, month, total_kwh, total_cost_eur,
       100 * total_cost_eur / NULLIF(total_kwh, 0) AS effective_price,
       total_kwh * 8.5 / 100 AS fixed_cost_eur, total_kwh * 8.5 / 100 - total_cost_eur AS savings_eur,
       CASE WHEN total_kwh = 0 THEN NULL
            WHEN 100 * total_cost_eur / total_kwh < 8.5 THEN 'down' ELSE 'up' END AS trend
FROM m
"""

MONTHLY_COMPARISON_MEAN_BASIS_SQL = _MONTHLY + """
SELECT meter_id, month, total_kwh, total_cost_eur, avg_price,
       total_kwh * 8.5 / 100 AS fixed_cost_eur, total_kwh * 8.5 / 100 - total_cost_eur AS savings_eur,
       CASE WHEN avg_price < 8.5 THEN 'down' ELSE 'up' END AS trend
FROM m
"""

MONTHLY_COST_AT_PERIOD_MEAN_SQL = _MONTHLY + """
SELECT meter_id, month, total_kwh, period_avg_price, total_kwh * period_avg_price / 100 AS cost_at_period_mean_eur
FROM m JOIN pm USING (meter_id)
"""

YEARLY_COMPARISON_SQL = _COSTS + """
, t AS (SELECT meter_id, CAST(year(ts_local) AS INTEGER) AS year, SUM(kwh) AS total_kwh,
               SUM(cost) AS total_cost_eur FROM c GROUP BY 1, 2)
SELECT meter_id, year, total_kwh, total_cost_eur, 100 * total_cost_eur / NULLIF(total_kwh, 0) AS effective_price,
       total_kwh * 8.5 / 100 AS fixed_cost_eur, total_kwh * 8.5 / 100 - total_cost_eur AS savings_eur,
       100 * (total_kwh * 8.5 / 100 - total_cost_eur) / NULLIF(total_kwh * 8.5 / 100, 0) AS savings_percent,
       CASE WHEN total_kwh * 8.5 / 100 - total_cost_eur > 0 THEN 'spot' ELSE 'fixed' END AS verdict
FROM t
"""

SPOT_VS_FIXED_REPORT_SQL = _COSTS + """
, r AS (SELECT meter_id, strftime(ts_local, '%Y-%m') AS period, COUNT(*) AS hours, SUM(kwh) AS total_kwh,
               SUM(cost) AS total_cost_eur, AVG(price) AS avg_price FROM c GROUP BY 1, 2
        UNION ALL
        SELECT meter_id, 'total', COUNT(*), SUM(kwh), SUM(cost), AVG(price) FROM c GROUP BY 1),
s AS (SELECT *, 100 * total_cost_eur / NULLIF(total_kwh, 0) AS effective_price,
             total_kwh * 8.5 / 100 AS fixed_cost_eur, total_kwh * 8.5 / 100 - total_cost_eur AS savings_eur
      FROM r)
SELECT meter_id, period, hours, total_kwh, total_cost_eur, avg_price, effective_price, fixed_cost_eur,
       savings_eur, 100 * savings_eur / NULLIF(fixed_cost_eur, 0) AS savings_percent,
       CASE WHEN period = 'total' THEN (CASE WHEN savings_eur > 0 THEN 'spot' ELSE 'fixed' END)
            WHEN effective_price IS NULL THEN NULL
            WHEN effective_price < 8.5 THEN 'down' ELSE 'up' END AS judgement
FROM s
"""

SPOT_CHEAPER_SHARE_SQL = _MONTHLY + """
SELECT month, COUNT(*) AS meters, COUNT(*) FILTER (WHERE total_kwh * 8.5 / 100 - total_cost_eur > 0) AS spot_cheaper,
       COUNT(*) FILTER (WHERE total_kwh * 8.5 / 100 - total_cost_eur > 0) / COUNT(*) AS share
FROM m GROUP BY 1
"""

TOP_SAVING_METERS_SQL = _COSTS + """
, y AS (SELECT meter_id, CAST(year(ts_local) AS INTEGER) AS year, SUM(kwh) AS total_kwh,
               SUM(cost) AS total_cost_eur, SUM(kwh) * 8.5 / 100 - SUM(cost) AS savings_eur
        FROM c GROUP BY 1, 2)
SELECT year, CAST(rn AS INTEGER) AS rank, meter_id, total_kwh, total_cost_eur, savings_eur
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY year ORDER BY savings_eur DESC, meter_id ASC) AS rn FROM y)
WHERE rn <= 10
"""

HOURLY_COST_BREAKDOWN_SQL = _COSTS + """
, m AS (SELECT meter_id, strftime(ts_local, '%Y-%m') AS month, SUM(kwh) AS total_kwh, SUM(cost) AS total_cost_eur,
               SUM(kwh * price / 100) AS energy_cost_eur
        FROM c GROUP BY 1, 2)
SELECT meter_id, month, total_kwh, total_cost_eur, energy_cost_eur, energy_cost_eur / 1.255 AS spot_before_vat_eur,
       energy_cost_eur - energy_cost_eur / 1.255 AS vat_eur, total_cost_eur - energy_cost_eur AS margin_eur
FROM m
"""

CHEAP_HOUR_USAGE_SQL = _COSTS + """
, d AS (SELECT meter_id, ts_local, kwh,
               4 * row_number() OVER (PARTITION BY meter_id, CAST(ts_local AS DATE) ORDER BY price, ts)
                 <= COUNT(*) OVER (PARTITION BY meter_id, CAST(ts_local AS DATE)) AS cheap FROM c)
SELECT meter_id, strftime(ts_local, '%Y-%m') AS month, COUNT(*) AS hours, COUNT(*) FILTER (WHERE cheap) AS cheap_hours,
       SUM(kwh) AS total_kwh, COALESCE(SUM(kwh) FILTER (WHERE cheap), 0) AS cheap_kwh,
       COALESCE(SUM(kwh) FILTER (WHERE cheap), 0) / NULLIF(SUM(kwh), 0) AS cheap_share
FROM d GROUP BY 1, 2
"""

UPCOMING_COST_FORECAST_SQL = _COSTS + f"""
, {_INTERVALS}
, ahead AS (SELECT * FROM iv
            WHERE fetch_id = (SELECT fetch_id FROM price_intervals ORDER BY fetched_at DESC, fetch_id DESC LIMIT 1)
              AND end_ts > start_ts AND start_ts >= fetched_at
            QUALIFY ROW_NUMBER() OVER (PARTITION BY start_ts ORDER BY pos) = 1),
expected AS (SELECT m.meter_id, a.start_ts, a.end_ts, a.price,
                    AVG(c.kwh) * (epoch(a.end_ts) - epoch(a.start_ts)) / 3600 AS expected_kwh
             FROM (SELECT DISTINCT meter_id FROM c) m CROSS JOIN ahead a
                  LEFT JOIN c ON c.meter_id = m.meter_id
                       AND isodow(c.ts_local) = isodow(timezone('Europe/Helsinki', a.start_ts))
                       AND hour(c.ts_local) = hour(timezone('Europe/Helsinki', a.start_ts))
             GROUP BY 1, 2, 3, 4)
SELECT *, expected_kwh * (price + 0.6) / 100 AS expected_cost_eur FROM expected
"""
