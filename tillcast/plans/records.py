"""Jobs over the workflow's own records: score log, saved forecasts, parameter
summaries and uploaded ledgers, plus data-quality and sketch summaries of the feed.

Each takes (spark, folder of tables) and returns a DataFrame.  Jobs that write
files put them in a fresh folder under the session's checkpoint folder and
return what reading them back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast import SERIES_KEYS as K
from tillcast.operators import sales as S
from tillcast.operators import orders as O
from tillcast.operators import series as R
from tillcast.operators import splits as SP
from tillcast.operators.matching import last_before, same
from tillcast.plans import prep
from tillcast.session import work_dir
from tillcast.sources import forecast_files as FF
from tillcast.sources import ledger as L
from tillcast.sources import params as PS
from tillcast.sources import score_log as SL
from tillcast.sources.tables import read_feed, read_table


# ----------------------------------------------------------------- score log
def read_score_log(spark: SparkSession, base: str) -> DataFrame:
    return SL.clean_score_log(read_table(spark, base, "score_log"))


def score_log_cleanup(spark: SparkSession, base: str) -> DataFrame:
    return SL.latest_scores(read_score_log(spark, base)).select(
        "run_id", "model", "store_id", "category", "mae", "n_entries")


def best_model_per_series(spark: SparkSession, base: str) -> DataFrame:
    return SL.best_model_per_series(read_score_log(spark, base))


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    return SL.model_comparison(read_score_log(spark, base))


def append_score_log(spark: SparkSession, base: str) -> DataFrame:
    """Append the runs one after another to a fresh log folder, then read it back."""
    path = work_dir(spark, "score-log")
    SL.append_by_run(read_table(spark, base, "score_log"), path)
    return SL.read_log(spark, path)


# ----------------------------------------------------------- saved forecasts
def _latest(spark, base):
    return FF.latest_writes(read_table(spark, base, "saved_forecasts"))


def _actuals(spark, base):
    series = R.fill_zero(prep.daily(spark, base))
    business = R.fill_zero(prep.business_daily(spark, base), keys=[])
    return FF.actuals(series, business)


def write_forecast_files(spark: SparkSession, base: str) -> DataFrame:
    path = work_dir(spark, "forecasts")
    FF.write_run_folders(_latest(spark, base), path)
    return FF.read_run_folders(spark, path)


def saved_forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return FF.forecast_accuracy(_latest(spark, base), _actuals(spark, base))


def compare_with_trailing(spark: SparkSession, base: str) -> DataFrame:
    return FF.compare_with_trailing(_latest(spark, base), _actuals(spark, base))


def forecast_overlay(spark: SparkSession, base: str) -> DataFrame:
    return FF.forecast_overlay(_latest(spark, base), _actuals(spark, base))


def _written(spark, base):
    """When each run's latest write was made, and the first day it forecasts, per series."""
    saved = FF.latest_writes(read_table(spark, base, "saved_forecasts"), ("written_at",))
    return saved.groupBy(*FF.RUN_KEYS).agg(F.max("written_at").alias("written_at"), F.min("ds").alias("first_ds"))


def forecast_blind_spots(spark: SparkSession, base: str) -> DataFrame:
    """Per saved forecast, the sales of earlier days that had not arrived when it was written."""
    written = _written(spark, base)
    sales = S.collapse_copies(S.deal_by_day(S.type_feed(read_feed(spark, base)))).where("n_copies > 0")
    return FF.unseen_sales(written, prep.saved(FF.sum_arrivals(written, sales), "arrivals"))


def forecast_track_record(spark: SparkSession, base: str) -> DataFrame:
    """Per saved forecast, the last parameters and score on record for its model when it was written, and its error."""
    params = PS.parse_param_summaries(read_table(spark, base, "param_summaries")).where("valid").select("run_id").distinct()
    times = read_table(spark, base, "param_summaries").select("run_id", SL.normalize_label("model").alias("model"), "written_at")
    documents = times.join(params, "run_id").select("model", F.col("written_at").alias("params_written_at"), F.col("run_id").alias("params_run_id"))
    log = read_score_log(spark, base)
    models = log.select("run_id", "model").union(times.select("run_id", "model")).groupBy("run_id").agg(F.min("model").alias("model"))
    scores = log.where("mae IS NOT NULL").select("model", *K, F.col("logged_at").alias("score_logged_at"), F.col("run_id").alias("score_run_id"),
                                                 F.col("mae").alias("score_mae"))
    errors = saved_forecast_accuracy(spark, base).select(*[F.col(c).alias(f"_{c}") for c in FF.RUN_KEYS], "mae")
    runs = _written(spark, base).join(models, "run_id", "left").join(errors, same(FF.RUN_KEYS, [f"_{c}" for c in FF.RUN_KEYS]), "left").select(
        *FF.RUN_KEYS, "written_at", "model", "mae")
    found = last_before(runs, "written_at", documents, "params_written_at", ["model"], ["params_run_id"], "params")
    found = last_before(found, "written_at", scores, "score_logged_at", ["model", *K], ["score_run_id", "score_mae"], "score")
    return found.select(*FF.RUN_KEYS, "written_at", "model", "params.params_run_id", "params.params_written_at", "score.score_run_id",
                        "score.score_logged_at", "score.score_mae", "mae")


# --------------------------------------------------------------- parameters
def parse_param_summaries(spark: SparkSession, base: str) -> DataFrame:
    return PS.parse_param_summaries(read_table(spark, base, "param_summaries"))


def write_model_params(spark: SparkSession, base: str) -> DataFrame:
    path = work_dir(spark, "params")
    PS.write_param_documents(read_table(spark, base, "param_summaries"), path)
    return PS.read_param_documents(spark, path)


# ---------------------------------------------------------------------- runs
def run_catalog(spark: SparkSession, base: str) -> DataFrame:
    """What each forecasting run left behind: scores, parameters and forecast days."""
    scores = score_log_cleanup(spark, base).groupBy("run_id").agg(
        F.min("model").alias("model"), F.count("mae").alias("n_scores"), F.avg("mae").alias("mean_mae"))
    params = parse_param_summaries(spark, base).select(
        "run_id", SL.normalize_label("model").alias("model"),
        F.when(F.col("valid"), "valid").otherwise("invalid").alias("params"))
    forecasts = _latest(spark, base).groupBy("run_id", *K).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")).withColumn("n_series", F.lit(1))
    runs = scores.unionByName(params, allowMissingColumns=True).unionByName(forecasts, allowMissingColumns=True)
    return runs.groupBy("run_id").agg(
        F.min("model").alias("model"), F.coalesce(F.max("n_scores"), F.lit(0)).alias("n_scores"),
        F.max("mean_mae").alias("mean_mae"), F.coalesce(F.max("params"), F.lit("none")).alias("params"),
        F.count("n_series").alias("n_series"), F.min("first_ds").alias("first_ds"), F.max("last_ds").alias("last_ds"))


def hyperparameter_effects(spark: SparkSession, base: str) -> DataFrame:
    """Mean error, relative to the series' daily sales, for each value of each boosting parameter."""
    span = F.date_diff(F.max("ds"), F.min("ds")) + 1
    daily = prep.daily(spark, base)
    series = daily.groupBy(*K).agg((F.sum("y") / span).alias("mean_y"))
    business = daily.agg((F.sum("y") / span).alias("mean_y"))
    sizes = series.unionByName(business, allowMissingColumns=True).where("mean_y > 0").select(
        F.col("store_id").alias("of_store"), F.col("category").alias("of_category"), "mean_y")
    params = parse_param_summaries(spark, base).where("valid").select("run_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("param"), F.col(name).cast("double").alias("value"))
        for name in PS.NUMBERS if name != "random_state"])).alias("p")).select("run_id", "p.*").where("value IS NOT NULL")
    scores = score_log_cleanup(spark, base).where(F.abs("mae") < float("inf"))
    same = F.col("store_id").eqNullSafe(F.col("of_store")) & F.col("category").eqNullSafe(F.col("of_category"))
    return scores.join(sizes, same).join(params, "run_id").groupBy("model", "param", "value").agg(
        F.avg(F.col("mae") / F.col("mean_y")).alias("mean_error"), F.count(F.lit(1)).alias("n_scores"),
        F.count_distinct("run_id").alias("n_runs"))


# ------------------------------------------------------------------- ledgers
def parse_ledger_lines(spark: SparkSession, base: str) -> DataFrame:
    return L.parse_ledger_lines(read_table(spark, base, "ledger_lines"))


def ledger_quarantine(spark: SparkSession, base: str) -> DataFrame:
    return L.ledger_quarantine(read_table(spark, base, "ledger_lines"))


def ledger_series_overview(spark: SparkSession, base: str) -> DataFrame:
    """Each ledger file as one zero-filled daily series, labelled train or test."""
    rows = parse_ledger_lines(spark, base)
    daily = S.daily_totals(rows, keys=["file_name"])
    dense = SP.with_split(R.dense_series(daily, "zero", keys=["file_name"]))
    return dense.select("file_name", "ds", "y", "is_gap", "split")


# ------------------------------------------------------------- feed summaries
def series_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per series: gaps, longest gap, missing amounts, refunds, re-sent copies and late arrivals."""
    late = F.col("first_ingested_at") > F.to_timestamp_ntz(F.date_add("sale_date", 3))
    counts = {
        "n_sales": F.count(F.lit(1)),
        "n_copies": F.sum(F.col("n_copies") - 1),
        "n_null_amount": F.count_if(F.col("transaction_amount").isNull()),
        "n_refund": F.count_if(F.col("transaction_amount") < 0),
        "n_late": F.count_if(late),
    }
    daily = prep.sales(spark, base).groupBy(*K, F.col("sale_date").alias("ds")).agg(
        *[count.alias(name) for name, count in counts.items()])
    gap = F.date_diff(F.lead("ds").over(R.series_window()), "ds") - 1
    return daily.withColumn("gap", gap).groupBy(*K).agg(
        F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("int").alias("n_gap_days"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("int").alias("longest_gap"),
        *[F.sum(name).alias(name) for name in counts])


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of sale amounts per series (rank error <= 1%)."""
    sales = prep.sales(spark, base).where(F.col("transaction_amount").isNotNull())
    q = F.percentile_approx("transaction_amount", [0.5, 0.9], 1000)
    return sales.groupBy(*K).agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        *K, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_sales(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct transactions per store and sale month, without deduplicating rows."""
    return S.approx_distinct_sales(S.prepare_feed(read_feed(spark, base)))


def order_grid(spark: SparkSession, base: str) -> DataFrame:
    """The 242 candidate ARIMA orders for every series."""
    return O.order_grid(R.series_bounds(prep.daily(spark, base)))


def order_label(spark: SparkSession, base: str) -> DataFrame:
    """Each candidate order as its label, with the numbers read back from the label."""
    labelled = order_grid(spark, base).select(*K, "candidate_id", O.order_label().alias("label"))
    return labelled.select("*", *O.order_from_label(F.col("label")))
