"""DuckDB SQL stating what several reports return, over the input tables
registered as views under their names. Tests compare the Spark plans with it.

The shared common table expressions restate the curation rules in SQL:
standardized text, the five quality rules, and the latest valid row per key.
Timestamps are TIMESTAMPTZ; UTC calendar parts go through ``timezone('UTC', ts)``.
"""

from __future__ import annotations

# Standardize, classify and keep the latest valid row per key.
CURATION_CTES = r"""
std AS (
  SELECT upper(trim(meter_id, ' ')) AS meter_id,
         CASE WHEN regexp_full_match(reading_timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
              THEN try_cast(replace(reading_timestamp, 'T', ' ') || '+00' AS TIMESTAMPTZ) END AS reading_timestamp,
         lower(trim(region, ' ')) AS region,
         CASE WHEN regexp_full_match(trim(energy_kwh, ' '),
                   '[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)')
              THEN try_cast(trim(energy_kwh, ' ') AS DOUBLE) END AS energy_kwh,
         source_system, source_file, ingested_at
  FROM meter_readings
),
reasons AS (
  SELECT *, CASE WHEN meter_id IS NULL THEN 'MISSING_METER_ID'
                 WHEN reading_timestamp IS NULL THEN 'INVALID_TIMESTAMP'
                 WHEN region IS NULL THEN 'MISSING_REGION'
                 WHEN energy_kwh IS NULL THEN 'MISSING_ENERGY'
                 WHEN energy_kwh < 0 THEN 'NEGATIVE_ENERGY' END AS dq_reason
  FROM std
),
classified AS (
  SELECT meter_id, reading_timestamp, region, energy_kwh, source_system, source_file, ingested_at,
         CASE WHEN dq_reason IS NULL THEN 'VALID' ELSE 'REJECTED' END AS dq_status, dq_reason
  FROM reasons
),
silver AS (
  SELECT meter_id, reading_timestamp, region, energy_kwh, source_system, source_file, ingested_at,
         dq_status, dq_reason
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id, reading_timestamp
                  ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, energy_kwh DESC NULLS LAST,
                           region DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
        FROM classified WHERE dq_status = 'VALID')
  WHERE rn = 1
),
fact AS (
  SELECT CAST(timezone('UTC', reading_timestamp) AS DATE) AS date_key, meter_id, reading_timestamp,
         CAST(hour(timezone('UTC', reading_timestamp)) AS INTEGER) AS reading_hour,
         CAST(year(timezone('UTC', reading_timestamp)) AS INTEGER) AS reading_year,
         CAST(month(timezone('UTC', reading_timestamp)) AS INTEGER) AS reading_month,
         region, energy_kwh, source_system, source_file, ingested_at
  FROM silver
),
kpis AS (
  SELECT date_key, region, sum(energy_kwh) AS total_energy_kwh, avg(energy_kwh) AS avg_meter_reading_kwh,
         CAST(count(DISTINCT meter_id) AS BIGINT) AS active_meter_count, CAST(count(*) AS BIGINT) AS reading_count,
         sum(energy_kwh) / count(DISTINCT meter_id) AS kwh_per_active_meter
  FROM fact GROUP BY date_key, region
),
dates AS (
  SELECT CAST(d AS DATE) AS date_key
  FROM (SELECT min(date_key) AS lo, max(date_key) AS hi FROM fact) b,
       LATERAL unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
)
"""


def _with(body: str) -> str:
    return "WITH " + CURATION_CTES.strip() + "\n" + body.strip()


STANDARDIZE_SQL = _with("SELECT * FROM std")
CLASSIFY_ROWS_SQL = _with("SELECT * FROM classified")
REJECTED_ROWS_SQL = _with("SELECT * FROM classified WHERE dq_status = 'REJECTED'")
SILVER_SQL = _with("SELECT * FROM silver")
TIME_ATTRIBUTES_SQL = _with(
    "SELECT meter_id, reading_timestamp, date_key, reading_hour, reading_year, reading_month FROM fact")
DATE_BOUNDS_SQL = _with("SELECT min(date_key) AS min_date, max(date_key) AS max_date FROM fact")
DIM_DATE_SQL = _with("""
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month,
       CAST(day(date_key) AS INTEGER) AS day, CAST(dayofweek(date_key) + 1 AS INTEGER) AS day_of_week
FROM dates""")
DAILY_KPIS_SQL = _with("SELECT * FROM kpis")
KPI_REPORT_SQL = _with("SELECT * FROM kpis ORDER BY date_key, region")
REGION_TOTALS_SQL = _with("SELECT region, sum(energy_kwh) AS total_energy_kwh FROM silver GROUP BY region")
TOTAL_ENERGY_SQL = _with("""
SELECT CAST(year(date_key) AS INTEGER) AS year, CAST(month(date_key) AS INTEGER) AS month, region,
       sum(energy_kwh) AS total_energy_kwh
FROM fact GROUP BY ALL""")
ACTIVE_METERS_SQL = _with(
    "SELECT date_key, CAST(count(DISTINCT meter_id) AS BIGINT) AS active_meters FROM fact GROUP BY date_key")
AVERAGE_READING_SQL = _with("""
SELECT region, reading_hour, avg(energy_kwh) AS avg_reading_kwh, CAST(count(*) AS BIGINT) AS reading_count
FROM fact GROUP BY region, reading_hour""")
KWH_PER_ACTIVE_METER_SQL = _with("""
SELECT reading_year, reading_month, region, sum(energy_kwh) AS total_energy_kwh,
       CAST(count(DISTINCT meter_id) AS BIGINT) AS active_meters,
       sum(energy_kwh) / count(DISTINCT meter_id) AS kwh_per_active_meter
FROM fact GROUP BY reading_year, reading_month, region""")
METER_DAILY_CONSUMPTION_SQL = _with("""
SELECT meter_id, date_key, sum(energy_kwh) AS total_kwh, CAST(count(*) AS BIGINT) AS reading_count
FROM fact GROUP BY meter_id, date_key""")
METER_AVERAGE_CONSUMPTION_SQL = _with("""
SELECT meter_id, CAST(count(*) AS BIGINT) AS reading_days, sum(total_kwh) AS total_kwh,
       sum(total_kwh) / count(*) AS avg_daily_kwh
FROM (SELECT meter_id, date_key, sum(energy_kwh) AS total_kwh FROM fact GROUP BY ALL) GROUP BY meter_id""")
READING_COMPLETENESS_SQL = _with("""
SELECT m.meter_id, d.date_key, CAST(coalesce(c.n, 0) AS BIGINT) AS actual_readings,
       CAST(24 AS BIGINT) AS expected_readings, coalesce(c.n, 0) / 24.0 AS completeness
FROM (SELECT DISTINCT meter_id FROM silver) m CROSS JOIN dates d
LEFT JOIN (SELECT meter_id, date_key, count(*) AS n FROM fact GROUP BY ALL) c
  ON c.meter_id = m.meter_id AND c.date_key = d.date_key""")
HOURLY_LOAD_PROFILE_SQL = _with("""
SELECT region, reading_hour, sum(energy_kwh) AS total_kwh,
       sum(energy_kwh) / (SELECT count(*) FROM dates) AS avg_hourly_kwh
FROM fact GROUP BY region, reading_hour""")
MONTHLY_REGION_TREND_SQL = _with("""
SELECT m.region, m.reading_year, m.reading_month, m.total_kwh, p.total_kwh AS prev_month_kwh,
       CASE WHEN p.total_kwh <> 0 THEN (m.total_kwh - p.total_kwh) / p.total_kwh END AS change_ratio
FROM (SELECT region, reading_year, reading_month, sum(energy_kwh) AS total_kwh FROM fact GROUP BY ALL) m
LEFT JOIN (SELECT region, reading_year, reading_month, sum(energy_kwh) AS total_kwh FROM fact GROUP BY ALL) p
  ON p.region = m.region AND p.reading_year * 12 + p.reading_month = m.reading_year * 12 + m.reading_month - 1""")
ROLLING_7DAY_REGION_ENERGY_SQL = _with("""
SELECT k.region, k.date_key, k.total_energy_kwh AS daily_kwh, sum(w.total_energy_kwh) AS rolling_7d_kwh,
       CAST(count(*) AS INTEGER) AS days_in_window
FROM kpis k JOIN kpis w ON w.region = k.region AND w.date_key BETWEEN k.date_key - 6 AND k.date_key
GROUP BY k.region, k.date_key, k.total_energy_kwh""")
PEAK_HOUR_PER_REGION_DAY_SQL = _with("""
SELECT date_key, region, CAST(arg_max(reading_hour, (hour_kwh, -reading_hour)) AS INTEGER) AS peak_hour,
       max(hour_kwh) AS peak_kwh, sum(hour_kwh) AS day_kwh
FROM (SELECT date_key, region, reading_hour, sum(energy_kwh) AS hour_kwh FROM fact GROUP BY ALL)
GROUP BY date_key, region""")
TOP_METERS_PER_REGION_SQL = _with("""
SELECT region, CAST(rk AS INTEGER) AS rank, meter_id, total_kwh FROM (
  SELECT region, meter_id, total_kwh,
         row_number() OVER (PARTITION BY region ORDER BY total_kwh DESC, meter_id ASC) AS rk
  FROM (SELECT region, meter_id, sum(energy_kwh) AS total_kwh FROM fact GROUP BY ALL))
WHERE rk <= 10""")
READING_GAP_RUNS_SQL = _with("""
SELECT meter_id, date_key + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - date_key - 1 AS INTEGER) AS gap_days
FROM (SELECT meter_id, date_key, lead(date_key) OVER (PARTITION BY meter_id ORDER BY date_key) AS nxt
      FROM (SELECT DISTINCT meter_id, date_key FROM fact))
WHERE nxt - date_key > 1""")
STUCK_METER_RUNS_SQL = _with("""
SELECT meter_id, min(reading_timestamp) AS run_start, max(reading_timestamp) AS run_end,
       CAST(count(*) AS BIGINT) AS reading_count, any_value(energy_kwh) AS energy_kwh
FROM (SELECT *, sum(brk) OVER (PARTITION BY meter_id ORDER BY reading_timestamp
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
      FROM (SELECT meter_id, reading_timestamp, energy_kwh,
                   CASE WHEN lag(energy_kwh) OVER w = energy_kwh AND NOT isnan(energy_kwh) THEN 0 ELSE 1 END AS brk
            FROM silver WINDOW w AS (PARTITION BY meter_id ORDER BY reading_timestamp)))
GROUP BY meter_id, grp HAVING count(*) >= 6""")
LATE_ARRIVAL_PROFILE_SQL = _with("""
SELECT CAST(floor((epoch_us(ingested_at) - epoch_us(reading_timestamp)) / 86400000000.0) AS BIGINT) AS lateness_days,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT meter_id) AS BIGINT) AS meter_count
FROM classified WHERE dq_status = 'VALID' GROUP BY 1""")
DUPLICATE_KEY_REPORT_SQL = _with("""
SELECT k.meter_id, k.reading_timestamp, k.row_count, k.distinct_values, k.file_count, k.first_ingested_at,
       k.last_ingested_at, coalesce(l.n >= 2, false) AS tied_latest
FROM (SELECT meter_id, reading_timestamp, CAST(count(*) AS BIGINT) AS row_count,
             CAST(count(DISTINCT energy_kwh) AS BIGINT) AS distinct_values,
             CAST(count(DISTINCT source_file) AS BIGINT) AS file_count,
             min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
      FROM classified WHERE dq_status = 'VALID' GROUP BY ALL HAVING count(*) > 1) k
LEFT JOIN (SELECT c.meter_id, c.reading_timestamp, count(DISTINCT c.energy_kwh) AS n
           FROM classified c JOIN (SELECT meter_id, reading_timestamp, max(ingested_at) AS mx FROM classified
                                   WHERE dq_status = 'VALID' GROUP BY ALL) m
             ON c.meter_id = m.meter_id AND c.reading_timestamp = m.reading_timestamp AND c.ingested_at = m.mx
           WHERE c.dq_status = 'VALID' GROUP BY ALL) l
  ON l.meter_id = k.meter_id AND l.reading_timestamp = k.reading_timestamp""")
_METRICS = """
metrics AS (
  SELECT CAST(count(*) AS BIGINT) AS total_rows,
         CAST(count(*) FILTER (WHERE dq_status = 'REJECTED') AS BIGINT) AS rejected_rows,
         CAST(count(*) - count(DISTINCT (meter_id, reading_timestamp)) AS BIGINT) AS duplicate_rows
  FROM classified),
rates AS (
  SELECT total_rows, rejected_rows, duplicate_rows,
         CASE WHEN total_rows > 0 THEN rejected_rows / total_rows ELSE 0.0 END AS rejection_rate,
         CASE WHEN total_rows > 0 THEN duplicate_rows / total_rows ELSE 0.0 END AS duplicate_rate,
         CASE WHEN total_rows > 0 THEN 1.0 - rejected_rows / total_rows ELSE 0.0 END AS valid_rate
  FROM metrics)
"""
QUALITY_METRICS_SQL = _with("," + _METRICS + "SELECT * FROM rates")
QUALITY_GATE_SQL = _with("," + _METRICS + """
SELECT *, (total_rows > 0 AND rejection_rate <= 0.02 AND duplicate_rate <= 0.01 AND valid_rate >= 0.98) AS passed
FROM rates""")
RULE_VIOLATION_COUNTS_SQL = _with("""
SELECT r.rule_code, CAST(r.v AS BIGINT) AS violations,
       CAST((SELECT count(*) FROM classified c WHERE c.dq_reason = r.rule_code) AS BIGINT) AS first_failures,
       CASE WHEN (SELECT count(*) FROM classified) > 0 THEN r.v / (SELECT count(*) FROM classified) END AS share
FROM (SELECT 'MISSING_METER_ID' AS rule_code, count(*) FILTER (WHERE meter_id IS NULL) AS v FROM classified
      UNION ALL SELECT 'INVALID_TIMESTAMP', count(*) FILTER (WHERE reading_timestamp IS NULL) FROM classified
      UNION ALL SELECT 'MISSING_REGION', count(*) FILTER (WHERE region IS NULL) FROM classified
      UNION ALL SELECT 'MISSING_ENERGY', count(*) FILTER (WHERE energy_kwh IS NULL) FROM classified
      UNION ALL SELECT 'NEGATIVE_ENERGY', count(*) FILTER (WHERE energy_kwh < 0) FROM classified) r""")
LAYER_COUNTS_SQL = _with("""
SELECT 'bronze' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM meter_readings
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'quarantine', count(*) FROM classified WHERE dq_status = 'REJECTED'
UNION ALL SELECT 'dim_meter', count(DISTINCT meter_id) FROM silver
UNION ALL SELECT 'dim_date', count(*) FROM dates
UNION ALL SELECT 'fact_energy', count(*) FROM fact
UNION ALL SELECT 'energy_daily_kpis', count(*) FROM kpis""")
CURRENT_VERSIONS_SQL = "SELECT * FROM meter_versions WHERE is_current"
EFFECTIVE_STATEMENTS_SQL = """
SELECT statement_id, account_id, period_start, period_end, billed_kwh, billed_amount, currency, status, issued_at
FROM (SELECT *, row_number() OVER (PARTITION BY account_id, period_start, period_end
                                   ORDER BY issued_at DESC, statement_id DESC) AS rn
      FROM billing_statements)
WHERE rn = 1 AND status <> 'cancelled'"""
ACCOUNT_DIMENSION_SQL = _with("""
SELECT a.account_id, a.meter_id, a.tariff_code, a.segment, a.opened_on, a.closed_on,
       (a.opened_on <= DATE '2025-03-31' AND (a.closed_on IS NULL OR a.closed_on > DATE '2025-03-31')) AS is_open,
       a.meter_id IN (SELECT meter_id FROM silver) AS meter_reports
FROM meter_accounts a""")
_PRICED = """,
md AS (SELECT meter_id, date_key, region, sum(energy_kwh) AS kwh, count(*) AS readings FROM fact GROUP BY ALL),
acc AS (
  SELECT d.meter_id, d.date_key, arg_max(a.account_id, a.account_id) AS account_id,
         arg_max(a.tariff_code, a.account_id) AS tariff_code, arg_max(a.segment, a.account_id) AS segment
  FROM (SELECT DISTINCT meter_id, date_key FROM md) d
  JOIN meter_accounts a ON a.meter_id = d.meter_id AND a.opened_on <= d.date_key
                        AND (a.closed_on IS NULL OR d.date_key < a.closed_on)
  GROUP BY d.meter_id, d.date_key),
priced AS (
  SELECT md.*, acc.account_id, acc.segment,
         (SELECT max(t.price_per_kwh) FROM tariffs t WHERE t.tariff_code = acc.tariff_code AND t.region = md.region
                 AND t.valid_from <= md.date_key AND (t.valid_to IS NULL OR md.date_key < t.valid_to)) AS price
  FROM md LEFT JOIN acc ON acc.meter_id = md.meter_id AND acc.date_key = md.date_key)
"""
DAILY_REVENUE_SQL = _with(_PRICED + """
SELECT date_key, region,
       sum(CASE WHEN price IS NOT NULL THEN kwh ELSE 0.0 END) AS priced_kwh,
       sum(CASE WHEN price IS NOT NULL THEN kwh * price ELSE 0.0 END) AS revenue,
       sum(CASE WHEN price IS NULL THEN kwh ELSE 0.0 END) AS unpriced_kwh
FROM priced GROUP BY date_key, region""")
MONTHLY_REVENUE_BY_SEGMENT_SQL = _with(_PRICED + """
SELECT CAST(year(date_key) AS INTEGER) AS reading_year, CAST(month(date_key) AS INTEGER) AS reading_month, segment,
       sum(kwh) AS priced_kwh, sum(kwh * price) AS revenue, CAST(count(DISTINCT account_id) AS BIGINT) AS accounts
FROM priced WHERE price IS NOT NULL GROUP BY ALL""")
BILLING_VARIANCE_SQL = _with(""",
eff AS (""" + EFFECTIVE_STATEMENTS_SQL + """)
SELECT e.statement_id, e.account_id, e.billed_kwh, coalesce(m.kwh, 0.0) AS metered_kwh,
       e.billed_kwh - coalesce(m.kwh, 0.0) AS variance_kwh,
       CASE WHEN coalesce(m.kwh, 0.0) <> 0 THEN (e.billed_kwh - coalesce(m.kwh, 0.0)) / m.kwh END AS variance_ratio
FROM eff e JOIN meter_accounts a ON a.account_id = e.account_id
LEFT JOIN (SELECT e2.statement_id, sum(f.energy_kwh) AS kwh
           FROM eff e2 JOIN meter_accounts a2 ON a2.account_id = e2.account_id
           JOIN fact f ON f.meter_id = a2.meter_id AND f.date_key BETWEEN e2.period_start AND e2.period_end
           GROUP BY e2.statement_id) m ON m.statement_id = e.statement_id""")
UNBILLED_CONSUMPTION_SQL = _with(_PRICED + """,
eff AS (""" + EFFECTIVE_STATEMENTS_SQL + """),
usage AS (SELECT account_id, CAST(year(date_key) AS INTEGER) AS reading_year,
                 CAST(month(date_key) AS INTEGER) AS reading_month, sum(kwh) AS unbilled_kwh,
                 CAST(sum(readings) AS BIGINT) AS reading_count
          FROM priced WHERE account_id IS NOT NULL GROUP BY ALL)
SELECT * FROM usage u WHERE NOT EXISTS (
  SELECT 1 FROM eff e WHERE e.account_id = u.account_id
    AND e.period_start <= last_day(make_date(u.reading_year, u.reading_month, 1))
    AND e.period_end >= make_date(u.reading_year, u.reading_month, 1))""")
WEATHER_ENRICHED_KPIS_SQL = _with("""
SELECT k.date_key, k.region, k.total_energy_kwh, k.active_meter_count, k.reading_count, w.mean_temp_c,
       w.precipitation_mm
FROM kpis k LEFT JOIN (SELECT DISTINCT region, obs_date, mean_temp_c, precipitation_mm FROM weather_daily) w
  ON w.region = k.region AND w.obs_date = k.date_key""")
POINT_IN_TIME_FACT_SQL = _with("""
SELECT f.meter_id, f.reading_timestamp, f.date_key,
       arg_max(v.meter_key, (v.effective_from, v.meter_key)) AS meter_key,
       arg_max(v.region, (v.effective_from, v.meter_key)) AS version_region
FROM fact f LEFT JOIN meter_versions v
  ON v.meter_id = f.meter_id AND v.effective_from <= f.date_key AND f.date_key < v.effective_to
GROUP BY f.meter_id, f.reading_timestamp, f.date_key""")
SCD2_CHANGES_SQL = """
WITH feed AS (SELECT DISTINCT change_id, meter_id, lower(trim(region, ' ')) AS region, as_of, received_at
              FROM meter_changes),
incoming AS (SELECT meter_id, arg_max(region, (as_of, received_at, change_id)) AS region FROM feed GROUP BY meter_id),
cur AS (SELECT meter_id, arg_max(region, (effective_from, meter_key)) AS region
        FROM meter_versions WHERE is_current GROUP BY meter_id)
SELECT i.meter_id, i.region FROM incoming i LEFT JOIN cur c ON c.meter_id = i.meter_id
WHERE c.meter_id IS NULL OR i.region IS DISTINCT FROM c.region"""
METER_REGION_CHANGES_SQL = _with("""
SELECT meter_id, date_key AS change_date, from_region, region AS to_region FROM (
  SELECT meter_id, date_key, region, lag(region) OVER (PARTITION BY meter_id ORDER BY date_key) AS from_region
  FROM (SELECT meter_id, date_key, arg_max(region, (reading_timestamp, region)) AS region FROM fact GROUP BY ALL))
WHERE from_region IS NOT NULL AND from_region <> region""")
SOURCE_SYSTEM_DAILY_MIX_SQL = _with("""
SELECT date_key, source_system, CAST(count(*) AS BIGINT) AS reading_count, sum(energy_kwh) AS total_kwh,
       count(*) / sum(count(*)) OVER (PARTITION BY date_key) AS reading_share
FROM fact GROUP BY date_key, source_system""")
MEASURE_CUBE_SQL = _with("""
SELECT f.reading_year AS year, f.reading_month AS month, CAST(dayofweek(f.date_key) + 1 AS INTEGER) AS day_of_week,
       m.region AS meter_region, sum(f.energy_kwh) AS total_energy_kwh,
       CAST(count(DISTINCT f.meter_id) AS BIGINT) AS active_meters, avg(f.energy_kwh) AS average_reading_kwh,
       sum(f.energy_kwh) / count(DISTINCT f.meter_id) AS kwh_per_active_meter
FROM fact f JOIN (SELECT meter_id, arg_max(region, reading_timestamp) AS region FROM fact GROUP BY meter_id) m
  ON m.meter_id = f.meter_id
GROUP BY GROUPING SETS ((), (1, 2), (3), (4), (1, 2, 3), (1, 2, 4), (3, 4), (1, 2, 3, 4))
HAVING count(*) > 0""")
KPI_RESTATEMENTS_SQL = _with(""",
lags AS (SELECT CAST(unnest([1, 7, 30]) AS INTEGER) AS lag_days),
known AS (
  SELECT lag_days, CAST(timezone('UTC', reading_timestamp) AS DATE) AS date_key, region, count(*) AS n,
         sum(energy_kwh) AS kwh
  FROM (SELECT l.lag_days, c.*, row_number() OVER (PARTITION BY l.lag_days, meter_id, reading_timestamp
                  ORDER BY ingested_at DESC NULLS LAST, source_file DESC NULLS LAST, energy_kwh DESC NULLS LAST,
                           region DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
        FROM classified c JOIN lags l ON CAST(timezone('UTC', ingested_at) AS DATE)
                                         <= CAST(timezone('UTC', reading_timestamp) AS DATE) + l.lag_days
        WHERE dq_status = 'VALID')
  WHERE rn = 1 GROUP BY ALL),
final AS (SELECT lag_days, date_key, region, count(*) AS n, sum(energy_kwh) AS kwh FROM fact, lags GROUP BY ALL)
SELECT date_key, region, lag_days, CAST(coalesce(k.n, 0) AS BIGINT) AS known_readings,
       coalesce(k.kwh, 0.0) AS known_kwh, CAST(coalesce(f.n, 0) AS BIGINT) AS final_readings,
       coalesce(f.kwh, 0.0) AS final_kwh
FROM known k FULL JOIN final f USING (date_key, region, lag_days)""")
BILL_AMOUNT_CHECK_SQL = _with(_PRICED + """,
eff AS (""" + EFFECTIVE_STATEMENTS_SQL + """),
bills AS (SELECT e.*, a.meter_id, a.tariff_code FROM eff e JOIN meter_accounts a ON a.account_id = e.account_id),
used AS (
  SELECT b.statement_id, md.kwh,
         (SELECT arg_max(t.price_per_kwh, t.valid_from) FROM tariffs t
          WHERE t.tariff_code = b.tariff_code AND t.region = md.region AND t.valid_from <= md.date_key
            AND (t.valid_to IS NULL OR md.date_key < t.valid_to)) AS price
  FROM bills b JOIN md ON md.meter_id = b.meter_id AND md.date_key BETWEEN b.period_start AND b.period_end),
energy AS (SELECT statement_id, sum(kwh * price) AS amount, sum(CASE WHEN price IS NULL THEN kwh END) AS unpriced
           FROM used GROUP BY statement_id),
days AS (SELECT b.statement_id, b.meter_id, b.tariff_code, CAST(d AS DATE) AS day
         FROM bills b, LATERAL unnest(generate_series(CAST(b.period_start AS TIMESTAMP),
                                                      CAST(b.period_end AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)),
latest AS (SELECT d.statement_id, d.day, arg_max(f.region, f.reading_timestamp) AS region
           FROM days d JOIN fact f ON f.meter_id = d.meter_id AND f.date_key <= d.day GROUP BY ALL),
firsts AS (SELECT meter_id, arg_min(region, reading_timestamp) AS region FROM fact GROUP BY meter_id),
placed AS (SELECT d.*, coalesce(l.region, f.region) AS region
           FROM days d LEFT JOIN latest l ON l.statement_id = d.statement_id AND l.day = d.day
           LEFT JOIN firsts f ON f.meter_id = d.meter_id),
charged AS (SELECT p.*, (SELECT arg_max(t.standing_charge_per_day, t.valid_from) FROM tariffs t
                         WHERE t.tariff_code = p.tariff_code AND t.region = p.region AND t.valid_from <= p.day
                           AND (t.valid_to IS NULL OR p.day < t.valid_to)) AS charge FROM placed p),
standing AS (SELECT statement_id, sum(charge) AS amount, count(*) - count(charge) AS uncharged
             FROM charged GROUP BY statement_id)
SELECT b.statement_id, b.account_id, b.billed_amount, coalesce(e.amount, 0.0) AS energy_amount,
       coalesce(e.unpriced, 0.0) AS unpriced_kwh, coalesce(s.amount, 0.0) AS standing_amount,
       CAST(s.uncharged AS BIGINT) AS uncharged_days, coalesce(e.amount, 0.0) + coalesce(s.amount, 0.0) AS expected_amount,
       b.billed_amount - (coalesce(e.amount, 0.0) + coalesce(s.amount, 0.0)) AS difference
FROM bills b LEFT JOIN energy e ON e.statement_id = b.statement_id LEFT JOIN standing s ON s.statement_id = b.statement_id""")
REVENUE_FACT_SQL = _with(_PRICED + """
SELECT p.account_id, p.date_key, p.region, a.tariff_code, p.kwh AS energy_kwh, p.price AS price_per_kwh,
       p.kwh * p.price AS revenue
FROM priced p JOIN meter_accounts a ON a.account_id = p.account_id""")
MEASURES_BY_SLICE_SQL = _with("""
SELECT CAST(reading_year AS INTEGER) AS year, CAST(reading_month AS INTEGER) AS month, region,
       sum(energy_kwh) AS total_energy_kwh, CAST(count(DISTINCT meter_id) AS BIGINT) AS active_meters,
       avg(energy_kwh) AS average_reading_kwh, sum(energy_kwh) / count(DISTINCT meter_id) AS kwh_per_active_meter
FROM fact WHERE isodow(date_key) <= 5 GROUP BY ALL""")
METER_HOURLY_SERIES_SQL = _with(""",
spans AS (
  SELECT meter_id, energy_kwh, CASE WHEN prev IS NULL OR ts - prev > 86400000000 THEN ts - 3600000000 ELSE prev END AS a, ts AS b
  FROM (SELECT meter_id, energy_kwh, epoch_us(reading_timestamp) AS ts,
               lag(epoch_us(reading_timestamp)) OVER (PARTITION BY meter_id ORDER BY reading_timestamp) AS prev
        FROM silver WHERE isfinite(energy_kwh))),
parts AS (SELECT *, unnest(generate_series(a // 3600000000, (b - 1) // 3600000000)) * 3600000000 AS h FROM spans)
SELECT meter_id, make_timestamptz(h) AS hour_start,
       sum(energy_kwh * (least(b, h + 3600000000) - greatest(a, h)) / (b - a)) AS energy_kwh,
       sum(least(b, h + 3600000000) - greatest(a, h)) / 60000000.0 AS covered_minutes
FROM parts GROUP BY meter_id, h""")
METER_LEVEL_SHIFTS_SQL = _with(""",
days AS (SELECT meter_id, date_key, avg(energy_kwh) AS x FROM fact WHERE isfinite(energy_kwh) GROUP BY ALL),
varying AS (SELECT meter_id FROM fact WHERE isfinite(energy_kwh) GROUP BY meter_id
            HAVING min(energy_kwh) < max(energy_kwh) AND count(DISTINCT date_key) >= 14),
splits AS (
  SELECT s.meter_id, s.date_key, avg(d.x) FILTER (WHERE d.date_key < s.date_key) AS before,
         avg(d.x) FILTER (WHERE d.date_key >= s.date_key) AS after, var_pop(d.x) * count(*) AS all_squares,
         var_pop(d.x) FILTER (WHERE d.date_key < s.date_key) * count(*) FILTER (WHERE d.date_key < s.date_key)
         + var_pop(d.x) FILTER (WHERE d.date_key >= s.date_key) * count(*) FILTER (WHERE d.date_key >= s.date_key) AS squares
  FROM days s JOIN days d ON d.meter_id = s.meter_id JOIN varying v ON v.meter_id = s.meter_id GROUP BY ALL
  HAVING count(*) FILTER (WHERE d.date_key < s.date_key) >= 7 AND count(*) FILTER (WHERE d.date_key >= s.date_key) >= 7)
SELECT meter_id, date_key AS shift_date, before AS mean_before, after AS mean_after, 1 - squares / all_squares AS explained
FROM splits QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY round(squares / all_squares, 12), date_key) = 1""")
RULE_VIOLATION_ALERTS_SQL = _with(""",
rules AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_date, r.rule_code,
         CASE r.rule_code WHEN 'MISSING_METER_ID' THEN meter_id IS NULL WHEN 'INVALID_TIMESTAMP' THEN reading_timestamp IS NULL
              WHEN 'MISSING_REGION' THEN region IS NULL WHEN 'MISSING_ENERGY' THEN energy_kwh IS NULL
              ELSE coalesce(energy_kwh < 0, false) END AS broken
  FROM classified, (SELECT unnest(['MISSING_METER_ID', 'INVALID_TIMESTAMP', 'MISSING_REGION', 'MISSING_ENERGY',
                                   'NEGATIVE_ENERGY']) AS rule_code) r),
days AS (SELECT ingest_date, rule_code, count(*) AS n, count(*) FILTER (WHERE broken) AS v FROM rules GROUP BY ALL),
usual AS (SELECT d.*, (SELECT sum(w.v) / sum(w.n) FROM days w WHERE w.rule_code = d.rule_code
                       AND w.ingest_date BETWEEN d.ingest_date - 7 AND d.ingest_date - 1) AS u FROM days d)
SELECT ingest_date, rule_code, CAST(n AS BIGINT) AS total_rows, CAST(v AS BIGINT) AS violations, v / n AS violation_rate,
       u AS usual_rate, coalesce(v >= 5 AND v / n > 2 * u, false) AS alert FROM usual""")
# Between two neighbouring starts or ends nothing changes, so counting per such stretch is enough.
VALIDITY_OVERLAPS_SQL = """
WITH periods AS (
  SELECT 'meter_accounts' AS source_table, meter_id AS owner, opened_on AS a, closed_on AS b FROM meter_accounts
  UNION ALL SELECT 'tariffs', tariff_code || '/' || region, valid_from, valid_to FROM tariffs
  UNION ALL SELECT 'meter_versions', meter_id, effective_from, effective_to FROM meter_versions),
closed AS (SELECT source_table, owner, a, coalesce(b, DATE '9999-12-31') AS b FROM periods),
edges AS (SELECT source_table, owner, a AS day FROM closed WHERE a < b UNION SELECT source_table, owner, b FROM closed WHERE a < b),
stretches AS (SELECT *, lead(day) OVER (PARTITION BY source_table, owner ORDER BY day) AS until FROM edges),
counted AS (SELECT s.source_table, s.owner, s.day, s.until, count(*) AS n FROM stretches s
            JOIN closed c ON c.source_table = s.source_table AND c.owner = s.owner AND c.a <= s.day AND s.until <= c.b
            GROUP BY ALL HAVING count(*) >= 2),
runs AS (SELECT *, sum(gap) OVER (PARTITION BY source_table, owner ORDER BY day) AS run FROM (
           SELECT *, CASE WHEN lag(until) OVER (PARTITION BY source_table, owner ORDER BY day) = day THEN 0 ELSE 1 END AS gap
           FROM counted))
SELECT source_table, owner, min(day) AS overlap_start, max(until) AS overlap_end, CAST(max(n) AS BIGINT) AS most_periods
FROM runs GROUP BY source_table, owner, run"""

REBILLING_SQL = _with(""",
source AS (""" + SILVER_SQL.replace("FROM meter_readings", "FROM reading_updates") + """),
changes AS (SELECT n.*, o.region AS old_region, o.energy_kwh AS old_kwh, o.meter_id IS NOT NULL AS replaces
            FROM source n LEFT JOIN silver o ON o.meter_id = n.meter_id AND o.reading_timestamp = n.reading_timestamp
            WHERE o.meter_id IS NULL OR n.ingested_at > o.ingested_at),
merged AS (SELECT s.meter_id, s.reading_timestamp, s.region, s.energy_kwh FROM silver s
           WHERE NOT EXISTS (SELECT 1 FROM changes c WHERE c.meter_id = s.meter_id AND c.reading_timestamp = s.reading_timestamp)
           UNION ALL SELECT meter_id, reading_timestamp, region, energy_kwh FROM changes),
eff AS (""" + EFFECTIVE_STATEMENTS_SQL + """),
bills AS (SELECT e.*, a.meter_id, a.tariff_code FROM eff e JOIN meter_accounts a ON a.account_id = e.account_id),
touched AS (SELECT b.statement_id, count(*) AS changed_readings
            FROM bills b JOIN changes c ON c.meter_id = b.meter_id
             AND CAST(timezone('UTC', c.reading_timestamp) AS DATE) BETWEEN b.period_start AND b.period_end
            WHERE NOT c.replaces OR c.region IS DISTINCT FROM c.old_region OR c.energy_kwh IS DISTINCT FROM c.old_kwh
            GROUP BY b.statement_id),
readings AS (SELECT 'old' AS state, meter_id, region, energy_kwh, CAST(timezone('UTC', reading_timestamp) AS DATE) AS day FROM silver
             UNION ALL SELECT 'new', meter_id, region, energy_kwh, CAST(timezone('UTC', reading_timestamp) AS DATE) FROM merged),
used AS (SELECT b.statement_id, r.state, r.day, r.region, b.tariff_code, sum(r.energy_kwh) AS kwh
         FROM touched JOIN bills b USING (statement_id)
         JOIN readings r ON r.meter_id = b.meter_id AND r.day BETWEEN b.period_start AND b.period_end GROUP BY ALL),
amounts AS (SELECT u.statement_id, u.state, sum(u.kwh * (
              SELECT arg_max(t.price_per_kwh, t.valid_from) FROM tariffs t
              WHERE t.tariff_code = u.tariff_code AND t.region = u.region AND t.valid_from <= u.day
                AND (t.valid_to IS NULL OR u.day < t.valid_to))) AS amount FROM used u GROUP BY ALL)
SELECT b.statement_id, b.account_id, CAST(t.changed_readings AS BIGINT) AS changed_readings,
       coalesce(o.amount, 0.0) AS old_amount, coalesce(n.amount, 0.0) AS new_amount,
       round(coalesce(n.amount, 0.0) - coalesce(o.amount, 0.0), 8) AS adjustment
FROM touched t JOIN bills b USING (statement_id)
LEFT JOIN amounts o ON o.statement_id = b.statement_id AND o.state = 'old'
LEFT JOIN amounts n ON n.statement_id = b.statement_id AND n.state = 'new'""")

ALL: dict[str, str] = {
    "standardize": STANDARDIZE_SQL,
    "classify_rows": CLASSIFY_ROWS_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "keep_latest": SILVER_SQL,
    "time_attributes": TIME_ATTRIBUTES_SQL,
    "date_bounds": DATE_BOUNDS_SQL,
    "dim_date": DIM_DATE_SQL,
    "daily_kpis": DAILY_KPIS_SQL,
    "kpi_report": KPI_REPORT_SQL,
    "region_totals": REGION_TOTALS_SQL,
    "total_energy": TOTAL_ENERGY_SQL,
    "active_meters": ACTIVE_METERS_SQL,
    "average_reading": AVERAGE_READING_SQL,
    "kwh_per_active_meter": KWH_PER_ACTIVE_METER_SQL,
    "meter_daily_consumption": METER_DAILY_CONSUMPTION_SQL,
    "meter_average_consumption": METER_AVERAGE_CONSUMPTION_SQL,
    "reading_completeness": READING_COMPLETENESS_SQL,
    "hourly_load_profile": HOURLY_LOAD_PROFILE_SQL,
    "monthly_region_trend": MONTHLY_REGION_TREND_SQL,
    "rolling_7day_region_energy": ROLLING_7DAY_REGION_ENERGY_SQL,
    "peak_hour_per_region_day": PEAK_HOUR_PER_REGION_DAY_SQL,
    "top_meters_per_region": TOP_METERS_PER_REGION_SQL,
    "reading_gap_runs": READING_GAP_RUNS_SQL,
    "stuck_meter_runs": STUCK_METER_RUNS_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "quality_metrics": QUALITY_METRICS_SQL,
    "quality_gate": QUALITY_GATE_SQL,
    "rule_violation_counts": RULE_VIOLATION_COUNTS_SQL,
    "layer_counts": LAYER_COUNTS_SQL,
    "current_versions": CURRENT_VERSIONS_SQL,
    "effective_statements": EFFECTIVE_STATEMENTS_SQL,
    "account_dimension": ACCOUNT_DIMENSION_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "monthly_revenue_by_segment": MONTHLY_REVENUE_BY_SEGMENT_SQL,
    "billing_variance": BILLING_VARIANCE_SQL,
    "unbilled_consumption": UNBILLED_CONSUMPTION_SQL,
    "weather_enriched_kpis": WEATHER_ENRICHED_KPIS_SQL,
    "point_in_time_fact": POINT_IN_TIME_FACT_SQL,
    "scd2_changes": SCD2_CHANGES_SQL,
    "meter_region_changes": METER_REGION_CHANGES_SQL,
    "source_system_daily_mix": SOURCE_SYSTEM_DAILY_MIX_SQL,
    "measure_cube": MEASURE_CUBE_SQL,
    "kpi_restatements": KPI_RESTATEMENTS_SQL,
    "bill_amount_check": BILL_AMOUNT_CHECK_SQL,
    "measures_by_slice": MEASURES_BY_SLICE_SQL,
    "meter_hourly_series": METER_HOURLY_SERIES_SQL,
    "meter_level_shifts": METER_LEVEL_SHIFTS_SQL,
    "rule_violation_alerts": RULE_VIOLATION_ALERTS_SQL,
    "validity_overlaps": VALIDITY_OVERLAPS_SQL,
}
