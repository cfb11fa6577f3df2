"""Score log, parameter documents, ledgers and forecast folders on rows built in the test."""

import datetime as dt
import math
import os
import subprocess
import sys
import tempfile

import pytest

from tillcast.operators.sales import feed_daily_totals, type_feed
from tillcast.plans import prepare
from tillcast.sources import ledger as L
from tillcast.sources.tables import CSV_OPTIONS, FEED_SCHEMA, scan_transactions
from tillcast.streaming.daily import day_totals

TS = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)


def _log(spark):
    # Made-up score rows: repeated rows, a header line read as data, NaN and infinity.
    rows = [(1, " auto arima", 5.0, 10, "dairy", TS), (1, " auto arima", 5.0, 10, "dairy", TS),
            (1, "ARIMA", float("nan"), None, None, TS), (2, "model", None, None, None, TS),
            (2, "XGBOOST", float("inf"), 10, "dairy", TS),
            (2, "xgboost", 1.0, 10, "dairy", TS + dt.timedelta(seconds=1))]
    return spark.createDataFrame(rows, "run_id BIGINT, model STRING, mae DOUBLE, store_id BIGINT, "
                                       "category STRING, logged_at TIMESTAMP_NTZ")


def test_ledger_lines(spark):
    # A made-up uploaded ledger with a byte-order mark, quotes, junk and a glued header.
    lines = ["\ufeffdate,transaction_amount,store_code,category\r", '3/1/2023,"1,234.50",S-1,dairy',
             "", "date,transaction_amount", "03-02-2023,NaN,S-2,deli", "2023-03-03,12.30 EUR,S-3,x",
             "02-30-2023,5,S-4,x", "2023-03-04,7,S-5", "2023-03-05,,S-6,meat",
             "2023-03-06,1,S-7,xdate,transaction_amount"]
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "file_name STRING, line_no INT, line STRING")
    kept = {r.line_no: r for r in L.parse_ledger_lines(df).collect()}
    assert kept[2].transaction_amount == 1234.5 and kept[2].sale_date == dt.date(2023, 3, 1)
    assert kept[5].transaction_amount is None and kept[9].transaction_amount is None
    assert kept[9].category == "meat"
    bad = {r.line_no: r.reason for r in L.ledger_quarantine(df).collect()}
    assert bad == {6: "bad_amount", 7: "bad_date", 8: "field_count", 10: "field_count"}


def test_ledger_quotes(spark):
    # Made-up ledger lines with unpaired, empty and very many quotes.
    lines = ["date,transaction_amount", '3/1/2023,"1,234.50"', '"3/1/2023","5"', '3/1/2023,""', '3/1/2023,5"', '3/1/2023,"1,2',
             "3/1/2023," + '"' * 40_000 + "7", "3/1/2023," + '"x,"' * 40_000]
    df = spark.createDataFrame([("f.csv", i, t) for i, t in enumerate(lines)], "file_name STRING, line_no INT, line STRING")
    assert {r.line_no: r.transaction_amount for r in L.parse_ledger_lines(df).collect()} == {1: 1234.5, 2: 5, 3: None, 6: 7}
    assert {r.line_no: r.reason for r in L.ledger_quarantine(df).collect()} == {4: "field_count", 5: "bad_date", 7: "bad_amount"}


def _feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_csv_feed_round_trip(spark):
    # Made-up feed rows with text that CSV readers like to change.
    texts = [" padded ", "a,b", 'say "hi"', "back\\slash", "two\nlines", "cr\r\nlf", "n/a", "e\u0301picerie", "   ", None]
    rows = [(i, "1/2/2023", 0.1 + 0.2, 7, t, None, t, "f", TS) for i, t in enumerate(texts)]
    odd = [(99, "", float("nan"), 7, "", "", "", "f", TS)]
    path = tempfile.mkdtemp(prefix="csv-test-") + "/feed"
    _feed(spark, rows + rows[:1] + odd).write.options(**CSV_OPTIONS, quoteAll="true").csv(path)
    got = sorted((tuple(r) for r in scan_transactions(spark, path).collect()), key=lambda r: r[0])
    assert got == [rows[0], *rows, (99, None, None, 7, None, None, None, "f", TS)]


def test_totals_parse_each_date_once(spark):
    feed = _feed(spark, [(1, "1/2/2024", 5.0, 7, "Deli ", None, None, "a", TS), (2, "TBD", 5.0, 7, "deli", None, None, "a", TS)])  # made-up rows
    daily = feed_daily_totals(feed)
    for job in (daily, daily.groupBy("store_id").count()):
        assert job._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(date#") == 1
    assert [(r.category, r.n_sales) for r in daily.collect()] == [("deli", 1)]


def test_suspect_amounts_read_the_feed_once(spark, tmp_path):
    # Made-up sales: a slipped decimal point and its copy, a sale without amount, one without date, and one id used for three sales.
    usual = [(i, "1/2/2024", 5.0, 7, "Deli ", None, None, "a", TS) for i in range(20)]
    slips = [(50, "1/2/2024", 500.0, 7, "deli", None, None, f, TS) for f in ("a", "b")]
    others = [(60, "1/2/2024", None, 7, "deli", None, None, "a", TS), (61, "TBD", 900.0, 7, "deli", None, None, "a", TS),
              (62, "1/3/2024", -200.0, 7, "deli", None, None, "a", TS), (70, "1/2/2024", None, 7, "tea", None, None, "a", TS),
              *[(80, "1/4/2024", 300.0, 7, "deli", channel, None, "a", TS) for channel in ("till", "web")],
              (80, "1/4/2024", 400.0, 7, "deli", "web", None, "a", TS)]
    blank = [(i, "1/2/2024", a, 7, None, None, None, "a", TS) for i, a in ((90, 1.0), (91, 1.0), (92, 30.0))]
    _feed(spark, usual + slips + others + blank).write.parquet(f"{tmp_path}/food_transactions.parquet")
    found = prepare.suspect_amounts(spark, str(tmp_path))
    got = sorted((r.txn_id, r.category, r.sale_date.day, r.transaction_amount, r.typical, r.day_total, r.clean_total) for r in found.collect())
    assert got == [(50, "deli", 2, 500.0, 5.0, 600.0, 100.0), (62, "deli", 3, -200.0, 5.0, -200.0, 0.0),
                   *[(80, "deli", 4, a, 5.0, 1000.0, 0.0) for a in (300.0, 300.0, 400.0)], (92, None, 2, 30.0, 1.0, 32.0, 2.0)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # no list of a day's sales, and no grouping of rows before they have moved
    assert plan.count("FileScan") == 1 and "collect_list" not in plan
    assert "Aggregate" not in plan[plan.index("REPARTITION_BY_NUM"):plan.index("FileScan")]


def test_streamed_days_are_summed_where_copies_meet(spark):
    # made-up rows: a sale, its copy and another sale of the day
    rows = type_feed(_feed(spark, [(i, "1/2/2024", 5.0, 7, "deli", None, None, "a", TS) for i in (1, 1, 2)]))
    days = day_totals(rows)
    # one move brings a day's rows together, one adds up its categories once these are clean
    assert days._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert [(r.y, r.n_sales) for r in days.collect()] == [(10.0, 2)]


def test_streams_go_on_after_a_stop(spark):
    from tillcast.plans import streams
    root, folder = (tempfile.mkdtemp(prefix="stream-test-") for _ in range(2))
    early, late = dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 20)
    # Made-up feed: the second delivery re-sends sale 1 late, adds to one old day and opens another.
    first = [(1, "1/2/2024", 5.0, 7, "deli", None, None, "a", late), (1, "1/2/2024", 5.0, 7, "deli", None, None, "a", early),
             (2, "1/5/2024", 1.0, 7, "deli", None, None, "a", dt.datetime(2024, 1, 5, 9)), (3, "junk", 1.0, 7, "deli", None, None, "a", early)]
    second = [(1, "1/2/2024", 5.0, 7, "deli", None, None, "b", late), (4, "1/2/2024", 2.0, 7, "deli", None, None, "b", late),
              (5, "2/19/2024", 4.0, 7, "deli", None, None, "b", late)]
    _feed(spark, first).write.parquet(f"{folder}/food_transactions_1.parquet")
    streams.maintain_on_time_totals(spark, folder, root)
    _feed(spark, second).write.parquet(f"{folder}/food_transactions_2.parquet")
    for _ in range(2):  # the second call finds nothing new
        days = streams.maintain_on_time_totals(spark, folder, root).collect()
        assert {r.ds.isoformat(): (r.y_on_time, r.n_on_time, r.n_late) for r in days} == {
            "2024-01-02": (5.0, 1, 1), "2024-01-05": (1.0, 1, 0), "2024-02-19": (4.0, 1, 0)}
    totals = {r.ds.isoformat(): (r.y, r.n_sales) for r in streams.maintain_daily_totals(spark, folder, root).collect()}
    assert totals == {"2024-01-02": (7.0, 2), "2024-01-05": (1.0, 1), "2024-02-19": (4.0, 1)}
    assert [r.txn_id for r in spark.read.parquet(f"{root}/quarantine").collect()] == [3]
    assert {r.txn_id for r in spark.read.parquet(f"{root}/late").collect()} == {1, 4}


@pytest.mark.parametrize("job", ["streaming_on_time_totals", "streaming_rolling_week_totals", "streaming_forecast_refresh"])
def test_one_stream_reads_the_feed_once(spark, tmp_path, monkeypatch, job):
    from pyspark.sql.streaming import DataStreamWriter
    from tillcast.plans import streams
    # A made-up feed of one sale a day, every other day.
    rows = [(i, f"2024-01-{i:02}", 1.0, 7, "deli", None, None, "a", dt.datetime(2024, 1, i, 12)) for i in range(1, 30, 2)]
    _feed(spark, rows).write.parquet(f"{tmp_path}/food_transactions.parquet")
    started, start = [], DataStreamWriter.start
    monkeypatch.setattr(DataStreamWriter, "start", lambda self, *a, **b: started.append(1) or start(self, *a, **b))
    got = getattr(streams, job)(spark, str(tmp_path)).collect()
    assert len(started) == 1
    assert len(got) == {"streaming_on_time_totals": 15, "streaming_rolling_week_totals": 29, "streaming_forecast_refresh": 7}[job]
    if job == "streaming_rolling_week_totals":
        assert {(r.ds.day, r.y7, r.n_days7) for r in got} >= {(1, 1.0, 1), (2, 1.0, 1), (7, 4.0, 4), (8, 3.0, 3), (29, 4.0, 4)}


def test_small_deliveries_share_a_stream_batch(spark, tmp_path):
    from tillcast.plans import streams
    for i in range(4):  # made-up deliveries of one sale each
        _feed(spark, [(i, "1/2/2024", 1.0, 7, "deli", None, None, f"{i}", TS)]).write.parquet(f"{tmp_path}/feed/food_transactions_{i}.parquet")
    days = streams.maintain_daily_totals(spark, f"{tmp_path}/feed", f"{tmp_path}/root").collect()
    assert [(r.y, r.n_sales) for r in days] == [(4.0, 4)]
    assert spark.read.parquet(f"{tmp_path}/root/days").select("batch").distinct().count() == 1


def test_days_close_once_and_refresh_forecasts(spark, tmp_path):
    from tillcast.plans import streams
    feed, root, start = f"{tmp_path}/feed", f"{tmp_path}/root", dt.datetime(2024, 1, 1)

    def deliver(name, days, store=1, late=0):
        # Made-up sales at noon, each sent twice; those of store 2 stop early.
        rows = [(1000 * store + d + late, f"{start + dt.timedelta(days=d):%Y-%m-%d}", float(d % 7), store, None, None, None, name,
                 start + dt.timedelta(days=d + late, hours=12)) for d in days]
        _feed(spark, rows + rows).write.parquet(f"{feed}/food_transactions_{name}.parquet")

    def closed():
        rows = spark.read.parquet(f"{root}/closed").collect()
        assert len({(r.store_id, r.ds) for r in rows}) == len(rows)  # no day comes twice
        assert all(r.y == (r.ds - start.date()).days % 7 and r.n_sales == 1 for r in rows)
        return {store: max((r.ds - start.date()).days for r in rows if r.store_id == store) for store in {r.store_id for r in rows}}

    deliver("a", range(20))
    deliver("b", range(10), store=2)
    first = streams.refresh_forecasts(spark, feed, root).collect()
    assert closed() == {1: 15, 2: 9} and len(first) == 14
    streams.refresh_forecasts(spark, feed, root)  # nothing new
    deliver("c", range(20, 30))
    deliver("d", [3], late=20)  # too late for a closed day
    week = {(r.store_id, r.step): r for r in streams.refresh_forecasts(spark, feed, root).collect()}
    assert closed() == {1: 25, 2: 9} and len(week) == 14
    for step in range(1, 8):
        assert week[1, step].ds == start.date() + dt.timedelta(days=25 + step) and abs(week[1, step].yhat - (25 + step) % 7) < 1e-9
        assert week[2, step].closed_ds == start.date() + dt.timedelta(days=9)


def test_jobs_ship_the_package_to_workers(data_root, tmp_path):
    """A session started elsewhere, whose workers can't import the package by themselves, runs Python steps."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (f"import sys; sys.path.insert(0, {root!r})\n"
              "from pyspark.sql import SparkSession\n"
              "from tillcast.plans import records\n"
              "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
              f"assert len(records.parse_param_summaries(spark, {data_root + '/sf0.001'!r}).collect()) > 0\n")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, check=True, timeout=120)
