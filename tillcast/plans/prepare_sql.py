"""SQL (DuckDB dialect) stating what the preparation jobs return, used to test them.

Tests run each statement over the same tables and compare it with the
DataFrame job of the same name.  The statements share the cleaning steps
below: date texts trimmed, '/' turned into '-', then year-month-day,
month-day-year and day-month-year tried in turn; NaN amounts as NULL;
categories NFC-normalized, trimmed and lower-cased; one row per txn_id.
"""

_YMD = r"'^(\d{4})-(\d{1,2})-(\d{1,2})( \d{1,2}:\d{2}(:\d{2})?)?$'"
_XYZ = r"'^(\d{1,2})-(\d{1,2})-(\d{4})( \d{1,2}:\d{2}(:\d{2})?)?$'"


def _date(y, m, d):
    return f"try_cast({y} || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE)"


PARSE_DATE_EXPR = f"""coalesce(
  CASE WHEN regexp_matches(s, {_YMD}) THEN
    {_date(f"regexp_extract(s, {_YMD}, 1)", f"regexp_extract(s, {_YMD}, 2)", f"regexp_extract(s, {_YMD}, 3)")} END,
  CASE WHEN regexp_matches(s, {_XYZ}) THEN coalesce(
    {_date(f"regexp_extract(s, {_XYZ}, 3)", f"regexp_extract(s, {_XYZ}, 1)", f"regexp_extract(s, {_XYZ}, 2)")},
    {_date(f"regexp_extract(s, {_XYZ}, 3)", f"regexp_extract(s, {_XYZ}, 2)", f"regexp_extract(s, {_XYZ}, 1)")}) END)"""

DATE_TEXTS_CTE = f"""texts AS (
  SELECT raw_date, replace(regexp_replace(raw_date, '^\\s+|\\s+$', '', 'g'), '/', '-') AS s
  FROM (SELECT DISTINCT date AS raw_date FROM food_transactions WHERE date IS NOT NULL)
), parsed_texts AS (SELECT raw_date, {PARSE_DATE_EXPR} AS parsed FROM texts)"""

SALES_CTE = f"""{DATE_TEXTS_CTE},
rows AS (
  SELECT f.txn_id, p.parsed AS sale_date,
    CASE WHEN isnan(f.transaction_amount) THEN NULL ELSE f.transaction_amount END AS transaction_amount,
    f.store_id,
    nullif(lower(regexp_replace(nfc_normalize(f.category), '^\\s+|\\s+$', '', 'g')), '') AS category,
    f.channel, f.ingested_at
  FROM food_transactions f JOIN parsed_texts p ON f.date = p.raw_date
  WHERE p.parsed IS NOT NULL
), sales AS (
  SELECT txn_id, arg_min(sale_date, ingested_at) AS sale_date,
    arg_min(transaction_amount, ingested_at) AS transaction_amount,
    arg_min(store_id, ingested_at) AS store_id, arg_min(category, ingested_at) AS category,
    arg_min(channel, ingested_at) AS channel, min(ingested_at) AS ingested_at,
    max(ingested_at) AS last_ingested_at, count(*) AS n_copies
  FROM rows GROUP BY txn_id
), daily AS (
  SELECT store_id, category, sale_date AS ds, coalesce(sum(transaction_amount), 0.0) AS y,
    count(*) AS n_sales, count(*) FILTER (WHERE transaction_amount IS NULL) AS n_null
  FROM sales GROUP BY ALL
), bounds AS (
  SELECT store_id, category, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_days,
    sum(n_sales) AS n_sales, CAST(max(ds) - min(ds) + 1 AS INTEGER) AS span_days
  FROM daily GROUP BY ALL
), spine AS (
  SELECT b.store_id, b.category, CAST(g.d AS DATE) AS ds, b.first_ds, b.last_ds
  FROM bounds b, LATERAL (SELECT unnest(generate_series(b.first_ds, b.last_ds, INTERVAL 1 DAY)) AS d) g
), dense AS (
  SELECT s.store_id, s.category, s.ds, d.y AS y_raw, d.ds IS NULL AS is_gap,
    coalesce(d.y, 0.0) AS y, s.first_ds, s.last_ds,
    greatest(s.first_ds, CAST(s.last_ds - 6 AS DATE)) AS cutoff
  FROM spine s LEFT JOIN daily d
    ON s.store_id = d.store_id AND s.category IS NOT DISTINCT FROM d.category AND s.ds = d.ds
)"""

INGEST_TRANSACTIONS_SQL = f"""WITH {SALES_CTE}
SELECT txn_id, sale_date, transaction_amount, store_id, category, channel, ingested_at FROM sales"""

TRANSACTIONS_QUARANTINE_SQL = f"""WITH {DATE_TEXTS_CTE}
SELECT f.txn_id, min(f.date) AS raw_date,
  CASE WHEN min(f.date) IS NULL OR regexp_replace(min(f.date), '^\\s+|\\s+$', '', 'g') = ''
       THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM food_transactions f LEFT JOIN parsed_texts p ON f.date = p.raw_date
WHERE p.parsed IS NULL GROUP BY f.txn_id"""

NORMALIZE_DATE_SEPARATORS_SQL = """SELECT DISTINCT date AS raw_date, replace(date, '/', '-') AS normalized
FROM food_transactions WHERE date IS NOT NULL"""

PARSE_MIXED_DATES_SQL = f"""WITH {DATE_TEXTS_CTE} SELECT raw_date, parsed FROM parsed_texts"""

DAILY_TOTALS_SQL = f"WITH {SALES_CTE} SELECT * FROM daily"

SERIES_BOUNDS_SQL = f"WITH {SALES_CTE} SELECT * FROM bounds"

DATE_SPINE_SQL = f"WITH {SALES_CTE} SELECT store_id, category, ds FROM spine"

DENSIFY_DAILY_SQL = f"WITH {SALES_CTE} SELECT store_id, category, ds, y_raw AS y, is_gap FROM dense"

FILL_ZERO_SQL = f"WITH {SALES_CTE} SELECT store_id, category, ds, y, is_gap FROM dense"

LINEAR_CTE = f"""{SALES_CTE},
nb AS (
  SELECT *,
    max(CASE WHEN NOT is_gap THEN ds END) OVER w_up AS d0,
    min(CASE WHEN NOT is_gap THEN ds END) OVER w_down AS d1
  FROM dense
  WINDOW w_up AS (PARTITION BY store_id, category ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_down AS (PARTITION BY store_id, category ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), lin AS (
  SELECT n.store_id, n.category, n.ds, n.last_ds,
    CASE WHEN NOT n.is_gap THEN n.y_raw
         ELSE a.y + (b.y - a.y) * (n.ds - n.d0) / (n.d1 - n.d0) END AS y, n.is_gap
  FROM nb n
  LEFT JOIN daily a ON a.store_id = n.store_id AND a.category IS NOT DISTINCT FROM n.category AND a.ds = n.d0
  LEFT JOIN daily b ON b.store_id = n.store_id AND b.category IS NOT DISTINCT FROM n.category AND b.ds = n.d1
), lags AS (
  SELECT store_id, category, ds, y, last_ds,
    lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3,
    lag(y, 4) OVER w AS lag_4, lag(y, 5) OVER w AS lag_5, lag(y, 6) OVER w AS lag_6,
    lag(y, 7) OVER w AS lag_7
  FROM lin WINDOW w AS (PARTITION BY store_id, category ORDER BY ds)
)"""

INTERPOLATE_LINEAR_SQL = f"WITH {LINEAR_CTE} SELECT store_id, category, ds, y, is_gap FROM lin"

LAG_FEATURES_SQL = f"""WITH {LINEAR_CTE}
SELECT store_id, category, ds, y, lag_1, lag_2, lag_3, lag_4, lag_5, lag_6, lag_7 FROM lags"""

LAGGED_FEATURE_MATRIX_SQL = f"""WITH {LINEAR_CTE}
SELECT store_id, category, ds,
  [CAST(year(ds) AS DOUBLE), CAST(month(ds) AS DOUBLE), CAST(day(ds) AS DOUBLE), CAST(isodow(ds) - 1 AS DOUBLE),
   lag_1, lag_2, lag_3, lag_4, lag_5, lag_6, lag_7] AS features, y AS label
FROM lags WHERE lag_7 IS NOT NULL"""

LAG_STATE_SQL = f"""WITH {LINEAR_CTE}
SELECT store_id, category, max(ds) AS last_ds, list(y ORDER BY ds DESC) AS state
FROM lin WHERE ds > last_ds - 7 GROUP BY ALL"""

ORDER_SERIES_SQL = f"""WITH {SALES_CTE}
SELECT s.store_id, s.category, s.ds, CAST(s.ds - s.first_ds AS INTEGER) AS idx,
  CAST(s.last_ds - s.first_ds + 1 AS INTEGER) AS n FROM spine s"""

DAILY_TOTALS_BY_LEVEL_SQL = f"""WITH {SALES_CTE}
SELECT 'store_category' AS level, store_id, category, ds, sum(y) AS y, sum(n_sales) AS n_sales FROM daily GROUP BY store_id, category, ds
UNION ALL SELECT 'store', store_id, NULL, ds, sum(y), sum(n_sales) FROM daily GROUP BY store_id, ds
UNION ALL SELECT 'category', NULL, category, ds, sum(y), sum(n_sales) FROM daily GROUP BY category, ds
UNION ALL SELECT 'all', NULL, NULL, ds, sum(y), sum(n_sales) FROM daily GROUP BY ds"""

HOLDOUT_SPLIT_SQL = f"""WITH {SALES_CTE}
SELECT store_id, category, CAST(last_ds - (least(span_days, 7) - 1) AS DATE) AS cutoff,
  CASE WHEN span_days > 7 THEN CAST(last_ds - 7 AS DATE) END AS last_train_ds,
  CAST(span_days - least(span_days, 7) AS INTEGER) AS n_train,
  CAST(least(span_days, 7) AS INTEGER) AS n_test
FROM bounds"""

VALIDATION_SPLIT_SQL = f"""WITH {SALES_CTE},
tr AS (SELECT *, count(*) OVER (PARTITION BY store_id, category) AS n,
  row_number() OVER (PARTITION BY store_id, category ORDER BY ds DESC) AS back
  FROM dense WHERE ds < cutoff)
SELECT store_id, category, ds, y,
  CASE WHEN back <= ceil(0.2 * n) THEN 'validation' ELSE 'train' END AS part FROM tr"""

TRAINING_WINDOW_SQL = f"""WITH {SALES_CTE}
SELECT m.months, d.store_id, d.category, d.ds, d.y
FROM dense d, (VALUES (1), (3)) m(months)
WHERE d.ds < d.cutoff AND d.ds >= CAST(d.cutoff - to_months(m.months) AS DATE)"""

RECENT_DAYS_SQL = f"""WITH {SALES_CTE}
SELECT store_id, category, ds, y, CASE WHEN ds >= cutoff THEN 'test' ELSE 'train' END AS split
FROM dense
WHERE ds >= cutoff OR (cutoff > first_ds AND ds >= CAST(cutoff - 1 - 90 AS DATE))"""

TAIL_ROWS_SQL = f"""WITH {SALES_CTE}
SELECT store_id, category, ds, y, CAST(last_ds - ds + 1 AS INTEGER) AS back
FROM dense WHERE last_ds - ds < 30"""

TRANSACTIONS_OVERVIEW_SQL = f"""WITH {SALES_CTE}
SELECT store_id, category, ds, y, is_gap, CASE WHEN ds >= cutoff THEN 'test' ELSE 'train' END AS split
FROM dense"""

CALENDAR_FEATURES_SQL = f"""WITH {SALES_CTE}
SELECT store_id, category, ds, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
  CAST(day(ds) AS INTEGER) AS day, CAST(isodow(ds) - 1 AS INTEGER) AS weekday FROM spine"""

FUTURE_CALENDAR_SQL = f"""WITH {SALES_CTE}, f AS (
  SELECT store_id, category, CAST(last_ds + CAST(s AS INTEGER) AS DATE) AS ds, CAST(s AS INTEGER) AS step
  FROM bounds, range(1, 31) r(s))
SELECT store_id, category, ds, step, CAST(year(ds) AS INTEGER) AS year, CAST(month(ds) AS INTEGER) AS month,
  CAST(day(ds) AS INTEGER) AS day, CAST(isodow(ds) - 1 AS INTEGER) AS weekday FROM f"""

HOLDOUT_NAIVE_SCORES_SQL = f"""WITH {SALES_CTE},
tr AS (SELECT store_id, category, avg(y) AS mean_y, arg_max(y, ds) AS last_y, count(*) AS n_train
       FROM dense WHERE ds < cutoff GROUP BY ALL),
te AS (SELECT d.store_id, d.category, d.y, p.y AS seasonal
       FROM dense d LEFT JOIN dense p ON p.store_id = d.store_id AND p.category IS NOT DISTINCT FROM d.category
         AND p.ds = d.ds - 7
       WHERE d.ds >= d.cutoff),
sc AS (SELECT te.store_id, te.category,
         avg(abs(te.y - tr.mean_y)) AS "MEAN", avg(abs(te.y - tr.last_y)) AS "LAST",
         avg(abs(te.y - te.seasonal)) AS "SEASONAL", max(coalesce(tr.n_train, 0)) AS n_train
       FROM te LEFT JOIN tr ON te.store_id = tr.store_id AND te.category IS NOT DISTINCT FROM tr.category
       GROUP BY ALL)
SELECT store_id, category, m.method,
  CASE WHEN n_train >= 7 THEN CASE m.method WHEN 'MEAN' THEN "MEAN" WHEN 'LAST' THEN "LAST" ELSE "SEASONAL" END END AS mae
FROM sc, (VALUES ('MEAN'), ('LAST'), ('SEASONAL')) m(method)"""

ROLLING_NAIVE_BACKTEST_SQL = f"""WITH {SALES_CTE},
o AS (SELECT b.store_id, b.category, k, CAST(b.last_ds - CAST(7 * k - 1 AS INTEGER) AS DATE) AS cutoff
      FROM bounds b, range(1, 9) r(k) WHERE b.span_days - 7 * k >= 28),
tr AS (SELECT o.store_id, o.category, o.k, avg(d.y) AS mean_y, arg_max(d.y, d.ds) AS last_y
       FROM o JOIN dense d ON d.store_id = o.store_id AND d.category IS NOT DISTINCT FROM o.category AND d.ds < o.cutoff
       GROUP BY ALL),
te AS (SELECT o.store_id, o.category, o.k, o.cutoff, d.y, p.y AS seasonal
       FROM o JOIN dense d ON d.store_id = o.store_id AND d.category IS NOT DISTINCT FROM o.category
         AND d.ds >= o.cutoff AND d.ds < o.cutoff + 7
       JOIN dense p ON p.store_id = d.store_id AND p.category IS NOT DISTINCT FROM d.category AND p.ds = d.ds - 7),
sc AS (SELECT te.store_id, te.category, te.k, te.cutoff,
         avg(abs(te.y - tr.mean_y)) AS "MEAN", avg(abs(te.y - tr.last_y)) AS "LAST",
         avg(abs(te.y - te.seasonal)) AS "SEASONAL"
       FROM te JOIN tr ON te.store_id = tr.store_id AND te.category IS NOT DISTINCT FROM tr.category AND te.k = tr.k
       GROUP BY ALL)
SELECT store_id, category, CAST(k AS INTEGER) AS k, m.method, cutoff,
  CASE m.method WHEN 'MEAN' THEN "MEAN" WHEN 'LAST' THEN "LAST" ELSE "SEASONAL" END AS mae
FROM sc, (VALUES ('MEAN'), ('LAST'), ('SEASONAL')) m(method)"""

STORE_SERIES_CATALOG_SQL = f"""WITH {SALES_CTE}
SELECT b.store_id, b.category, b.first_ds, b.last_ds, b.n_days, s.store_code, s.store_format,
  s.opened_on, s.closed_on,
  s.closed_on IS NULL AND b.last_ds >= CAST((SELECT max(last_ds) FROM bounds) - 7 AS DATE) AS active
FROM bounds b LEFT JOIN stores s ON b.store_id = s.store_id"""


UPSERT_TRANSACTIONS_SQL = f"""WITH {SALES_CTE}
SELECT txn_id, sale_date, transaction_amount, store_id, category, ingested_at AS first_ingested_at,
  last_ingested_at, CAST(n_copies AS INTEGER) AS n_copies FROM sales"""

SUSPECT_AMOUNTS_SQL = f"""WITH {SALES_CTE},
typical AS (SELECT category, median(abs(transaction_amount)) AS typical FROM sales GROUP BY category),
judged AS (SELECT s.*, typical, coalesce(typical > 0 AND abs(transaction_amount) >= 20 * typical, false) AS suspect
           FROM sales s JOIN typical t ON s.category IS NOT DISTINCT FROM t.category),
totals AS (SELECT store_id, category, sale_date, sum(transaction_amount) AS day_total,
             coalesce(sum(transaction_amount) FILTER (WHERE NOT suspect), 0.0) AS clean_total
           FROM judged GROUP BY ALL)
SELECT txn_id, j.store_id, j.category, j.sale_date, transaction_amount, typical, day_total, clean_total
FROM judged j JOIN totals t ON j.store_id = t.store_id AND j.sale_date = t.sale_date
  AND j.category IS NOT DISTINCT FROM t.category
WHERE suspect"""

WEEKLY_DECOMPOSITION_SQL = f"""WITH {SALES_CTE},
trends AS (SELECT d.store_id, d.category, d.ds, d.y, CASE WHEN count(*) = 7 THEN avg(n.y) END AS trend
           FROM dense d JOIN dense n ON d.store_id = n.store_id AND d.category IS NOT DISTINCT FROM n.category
             AND n.ds BETWEEN d.ds - 3 AND d.ds + 3
           GROUP BY ALL),
weekdays AS (SELECT store_id, category, dayofweek(ds) AS weekday, avg(y - trend) AS usual FROM trends
             GROUP BY ALL HAVING count(trend) > 0),
centres AS (SELECT store_id, category, avg(usual) AS centre FROM weekdays GROUP BY ALL HAVING count(*) = 7)
SELECT t.store_id, t.category, t.ds, t.y, trend, usual - centre AS weekly, t.y - trend - (usual - centre) AS remainder
FROM trends t
LEFT JOIN weekdays w ON t.store_id = w.store_id AND t.category IS NOT DISTINCT FROM w.category AND weekday = dayofweek(t.ds)
LEFT JOIN centres c ON t.store_id = c.store_id AND t.category IS NOT DISTINCT FROM c.category"""

STREAMING_ON_TIME_TOTALS_SQL = f"""WITH {SALES_CTE},
judged AS (SELECT *, ingested_at <= CAST(sale_date + 3 AS TIMESTAMP) AS on_time FROM sales)
SELECT store_id, category, sale_date AS ds,
  coalesce(sum(transaction_amount) FILTER (WHERE on_time), 0.0) AS y_on_time,
  count(*) FILTER (WHERE on_time) AS n_on_time, count(*) FILTER (WHERE NOT on_time) AS n_late
FROM judged GROUP BY ALL"""

STREAMING_DAILY_TOTALS_SQL = f"WITH {SALES_CTE} SELECT store_id, category, ds, y, n_sales FROM daily"
