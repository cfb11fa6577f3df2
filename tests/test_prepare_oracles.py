"""Each preparation job equals its SQL run by DuckDB over the same tables."""

import os

import pytest

from oracle import compare, first_difference
from tillcast.plans import prepare_sql

JOBS = [name[:-4].lower() for name in dir(prepare_sql) if name.endswith("_SQL")]
CORE = ["ingest_transactions", "transactions_quarantine", "parse_mixed_dates", "daily_totals",
        "series_bounds", "holdout_split", "lag_state", "holdout_naive_scores",
        "upsert_transactions", "suspect_amounts", "streaming_daily_totals", "streaming_on_time_totals"]


RECORD_JOBS = ["read_score_log", "score_log_cleanup", "best_model_per_series", "model_comparison",
               "append_score_log", "write_forecast_files", "series_quality_report", "run_catalog",
               "hyperparameter_effects", "saved_forecast_accuracy", "compare_with_trailing", "forecast_overlay",
               "forecast_blind_spots", "forecast_track_record"]


@pytest.mark.parametrize("name", RECORD_JOBS)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_record_jobs_match_sql(spark, data_root, name, scale):
    from tillcast.plans import records, records_sql
    base = os.path.join(data_root, scale)
    got, want = compare(getattr(records, name)(spark, base),
                        getattr(records_sql, name.upper() + "_SQL"), base)
    assert first_difference(got, want) is None, first_difference(got, want)
