"""SQL (DuckDB dialect) stating what several record jobs return, used to test them."""

from tillcast.plans.prepare_sql import SALES_CTE

_CLEAN_LOG = r"""clean AS (
  SELECT run_id, upper(regexp_replace(model, '^\s+|\s+$', '', 'g')) AS model,
    CASE WHEN isnan(mae) THEN NULL ELSE mae END AS mae, store_id, category, logged_at
  FROM score_log WHERE upper(regexp_replace(model, '^\s+|\s+$', '', 'g')) <> 'MODEL')"""

READ_SCORE_LOG_SQL = f"WITH {_CLEAN_LOG} SELECT * FROM clean"

SCORE_LOG_CLEANUP_SQL = f"""WITH {_CLEAN_LOG},
ranked AS (SELECT *,
  row_number() OVER (PARTITION BY run_id, model, store_id, category
                     ORDER BY logged_at DESC, mae DESC NULLS LAST) AS rn,
  count(*) OVER (PARTITION BY run_id, model, store_id, category) AS n
  FROM clean)
SELECT run_id, model, store_id, category, mae, CAST(n AS INTEGER) AS n_entries FROM ranked WHERE rn = 1"""

BEST_MODEL_PER_SERIES_SQL = f"""WITH {_CLEAN_LOG},
means AS (SELECT store_id, category, model, avg(mae) AS mean_mae FROM clean
          WHERE mae IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY store_id, category ORDER BY mean_mae, model) AS rn,
           count(*) OVER (PARTITION BY store_id, category) AS n FROM means)
SELECT store_id, category, model AS best_model, mean_mae AS best_mae, CAST(n AS INTEGER) AS n_models
FROM ranked WHERE rn = 1"""

MODEL_COMPARISON_SQL = f"""WITH {_CLEAN_LOG},
agg AS (SELECT model, avg(mae) AS mean_mae, count(mae) AS n_scores FROM clean GROUP BY model)
SELECT model, mean_mae, n_scores, CAST(rank() OVER (ORDER BY mean_mae ASC NULLS LAST) AS INTEGER) AS rnk
FROM agg"""

APPEND_SCORE_LOG_SQL = "SELECT run_id, model, mae, store_id, category, logged_at FROM score_log"

WRITE_FORECAST_FILES_SQL = """SELECT run_id, store_id, category, ds, year, month, day, weekday, transaction_amount
FROM saved_forecasts s
WHERE written_at = (SELECT max(written_at) FROM saved_forecasts t WHERE t.run_id = s.run_id)"""

ORDER_GRID_SQL = f"""WITH {SALES_CTE}
SELECT b.store_id, b.category, CAST(22 * p + 11 * d + q AS INTEGER) AS candidate_id,
  CAST(p AS INTEGER) AS p, CAST(d AS INTEGER) AS d, CAST(q AS INTEGER) AS q
FROM bounds b, range(0, 11) rp(p), range(0, 2) rd(d), range(0, 11) rq(q)"""

SERIES_QUALITY_REPORT_SQL = f"""WITH {SALES_CTE},
gaps AS (SELECT store_id, category, ds,
  lead(ds) OVER (PARTITION BY store_id, category ORDER BY ds) - ds - 1 AS gap FROM daily),
g AS (SELECT store_id, category, min(ds) AS first_ds, max(ds) AS last_ds,
  CAST(coalesce(sum(gap), 0) AS INTEGER) AS n_gap_days, CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap
  FROM gaps GROUP BY ALL),
s AS (SELECT store_id, category, count(*) AS n_sales, sum(n_copies - 1) AS n_copies,
  count(*) FILTER (WHERE transaction_amount IS NULL) AS n_null_amount,
  count(*) FILTER (WHERE transaction_amount < 0) AS n_refund,
  count(*) FILTER (WHERE ingested_at > CAST(sale_date + 3 AS TIMESTAMP)) AS n_late
  FROM sales GROUP BY ALL)
SELECT g.store_id, g.category, first_ds, last_ds, n_gap_days, longest_gap, n_sales,
  CAST(n_copies AS BIGINT) AS n_copies, n_null_amount, n_refund, n_late
FROM g JOIN s ON g.store_id = s.store_id AND g.category IS NOT DISTINCT FROM s.category"""


_RUNS = f"""{_CLEAN_LOG}, latest AS ({SCORE_LOG_CLEANUP_SQL}),
docs AS (SELECT run_id, min(upper(trim(model))) AS model,
           try_cast(regexp_replace(min(params_json), '\\bNaN\\b', 'null', 'g') AS JSON) AS doc
         FROM param_summaries GROUP BY run_id)"""

RUN_CATALOG_SQL = f"""WITH {_RUNS}, forecasts AS ({WRITE_FORECAST_FILES_SQL}),
runs AS (SELECT run_id, model FROM clean UNION ALL SELECT run_id, model FROM docs
         UNION ALL SELECT run_id, NULL FROM forecasts)
SELECT run_id, min(r.model) AS model,
  (SELECT count(mae) FROM latest l WHERE l.run_id = r.run_id) AS n_scores,
  (SELECT avg(mae) FROM latest l WHERE l.run_id = r.run_id) AS mean_mae,
  coalesce((SELECT CASE WHEN doc IS NULL THEN 'invalid' ELSE 'valid' END FROM docs d WHERE d.run_id = r.run_id), 'none') AS params,
  (SELECT count(DISTINCT (store_id, category)) FROM forecasts f WHERE f.run_id = r.run_id) AS n_series,
  (SELECT min(ds) FROM forecasts f WHERE f.run_id = r.run_id) AS first_ds,
  (SELECT max(ds) FROM forecasts f WHERE f.run_id = r.run_id) AS last_ds
FROM runs r GROUP BY run_id"""

HYPERPARAMETER_EFFECTS_SQL = f"""WITH {SALES_CTE}, {_RUNS},
sizes AS (SELECT store_id, category, avg(y) AS mean_y FROM dense GROUP BY ALL
          UNION ALL SELECT NULL, NULL, sum(y) / (max(ds) - min(ds) + 1) FROM dense),
params AS (SELECT run_id, param, CAST(json_extract_string(doc, param) AS DOUBLE) AS value
           FROM docs, (VALUES ('learning_rate'), ('n_estimators'), ('max_depth'), ('num_leaves'), ('subsample'),
                              ('colsample_bytree')) p(param)
           WHERE doc IS NOT NULL)
SELECT l.model, param, value, avg(mae / mean_y) AS mean_error, count(*) AS n_scores, count(DISTINCT l.run_id) AS n_runs
FROM latest l JOIN params p ON l.run_id = p.run_id
JOIN sizes s ON l.store_id IS NOT DISTINCT FROM s.store_id AND l.category IS NOT DISTINCT FROM s.category
WHERE isfinite(mae) AND mean_y > 0 AND value IS NOT NULL
GROUP BY ALL"""


_LATEST_FORECASTS = f"""latest_rows AS (
  SELECT run_id, store_id, category, ds, CAST(transaction_amount AS DOUBLE) AS yhat, written_at
  FROM saved_forecasts s WHERE written_at = (SELECT max(written_at) FROM saved_forecasts t WHERE t.run_id = s.run_id)),
business AS (SELECT min(ds) AS a, max(ds) AS b FROM daily),
actuals AS (
  SELECT store_id, category, ds, y FROM dense
  UNION ALL SELECT NULL, NULL, d.ds, coalesce((SELECT sum(y) FROM daily WHERE daily.ds = d.ds), 0)
  FROM (SELECT CAST(unnest(generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS ds FROM business) d)"""

_ERRORS = """count(y) AS n, avg(abs(y - yhat)) AS mae,
  CASE WHEN count(*) FILTER (WHERE y = 0 AND yhat = 0) = 0 THEN
    100 * median(CASE WHEN y <> 0 THEN abs(y - yhat) / abs(y) WHEN y = 0 THEN CAST('Infinity' AS DOUBLE) END) END AS mdape"""

SAVED_FORECAST_ACCURACY_SQL = f"""WITH {SALES_CTE}, {_LATEST_FORECASTS}
SELECT run_id, store_id, category, CAST(n_forecast AS INTEGER) AS n_forecast, CAST(n AS INTEGER) AS n_actual, mae, mdape
FROM (SELECT run_id, f.store_id, f.category, count(*) AS n_forecast, {_ERRORS}
  FROM latest_rows f LEFT JOIN actuals a ON a.store_id IS NOT DISTINCT FROM f.store_id
    AND a.category IS NOT DISTINCT FROM f.category AND a.ds = f.ds GROUP BY ALL)"""

COMPARE_WITH_TRAILING_SQL = f"""WITH {SALES_CTE}, {_LATEST_FORECASTS},
f AS (SELECT *, count(*) OVER (PARTITION BY run_id, store_id, category) AS h FROM latest_rows)
SELECT run_id, store_id, category, CAST(n AS INTEGER) AS n_pairs, mae AS mae_trailing, mdape AS mdape_trailing
FROM (SELECT run_id, f.store_id, f.category, {_ERRORS}
  FROM f LEFT JOIN actuals a ON a.store_id IS NOT DISTINCT FROM f.store_id
    AND a.category IS NOT DISTINCT FROM f.category AND a.ds = f.ds - CAST(h AS INTEGER) GROUP BY ALL)"""

FORECAST_OVERLAY_SQL = f"""WITH {SALES_CTE}, {_LATEST_FORECASTS},
firsts AS (SELECT run_id, store_id, category, min(ds) AS f FROM latest_rows GROUP BY ALL)
SELECT run_id, store_id, category, ds, 'forecast' AS segment, yhat AS value FROM latest_rows
UNION ALL SELECT run_id, f.store_id, f.category, f.ds, 'actual', y FROM latest_rows f
  JOIN actuals a ON a.store_id IS NOT DISTINCT FROM f.store_id AND a.category IS NOT DISTINCT FROM f.category AND a.ds = f.ds
UNION ALL SELECT run_id, f.store_id, f.category, a.ds, 'history', y FROM firsts f
  JOIN actuals a ON a.store_id IS NOT DISTINCT FROM f.store_id AND a.category IS NOT DISTINCT FROM f.category
    AND a.ds >= f.f - 30 AND a.ds < f.f"""

FORECAST_BLIND_SPOTS_SQL = f"""WITH {SALES_CTE}, {_LATEST_FORECASTS},
f AS (SELECT run_id, store_id, category, max(written_at) AS written_at, min(ds) AS first_ds FROM latest_rows GROUP BY ALL)
SELECT run_id, f.store_id, f.category, written_at, first_ds, count(s.txn_id) AS n_unseen,
  coalesce(sum(s.transaction_amount), 0) AS amount_unseen, count(DISTINCT s.sale_date) AS n_days, min(s.sale_date) AS oldest_ds
FROM f LEFT JOIN sales s ON s.sale_date < first_ds AND s.ingested_at > written_at
  AND ((f.store_id IS NULL AND f.category IS NULL)
       OR (s.store_id IS NOT DISTINCT FROM f.store_id AND s.category IS NOT DISTINCT FROM f.category))
GROUP BY ALL"""

FORECAST_TRACK_RECORD_SQL = f"""WITH {SALES_CTE}, {_RUNS}, errors AS ({SAVED_FORECAST_ACCURACY_SQL}),
models AS (SELECT run_id, min(model) AS model FROM (SELECT run_id, model FROM clean UNION ALL SELECT run_id, model FROM docs) GROUP BY run_id),
f AS (SELECT e.run_id, e.store_id, e.category, e.mae, m.model,
        (SELECT max(written_at) FROM saved_forecasts s WHERE s.run_id = e.run_id) AS written_at
      FROM errors e LEFT JOIN models m USING (run_id)),
documents AS (SELECT DISTINCT p.run_id, p.written_at AS made, d.model FROM param_summaries p JOIN docs d USING (run_id) WHERE doc IS NOT NULL),
p AS (SELECT f.run_id, f.store_id, f.category, max({{'a': made, 'b': d.run_id}}) AS p
      FROM f JOIN documents d ON d.model = f.model AND made <= f.written_at GROUP BY ALL),
s AS (SELECT f.run_id, f.store_id, f.category, max({{'a': logged_at, 'b': c.run_id, 'c': c.mae}}) AS s
      FROM f JOIN clean c ON c.model = f.model AND logged_at <= f.written_at AND c.mae IS NOT NULL
        AND c.store_id IS NOT DISTINCT FROM f.store_id AND c.category IS NOT DISTINCT FROM f.category GROUP BY ALL)
SELECT f.run_id, f.store_id, f.category, f.written_at, f.model, p.p.b AS params_run_id, p.p.a AS params_written_at,
  s.s.b AS score_run_id, s.s.a AS score_logged_at, s.s.c AS score_mae, f.mae
FROM f LEFT JOIN p ON p.run_id = f.run_id AND p.store_id IS NOT DISTINCT FROM f.store_id AND p.category IS NOT DISTINCT FROM f.category
LEFT JOIN s ON s.run_id = f.run_id AND s.store_id IS NOT DISTINCT FROM f.store_id AND s.category IS NOT DISTINCT FROM f.category"""
