"""tillcast: daily sales series for forecasting on Spark.

Raw till feeds and ledger files become clean sales, sales become dense daily
series per (store, category), and series are split, featurized, forecast with
closed-form and linear lag models, and scored.  Every step takes and returns
DataFrames.
"""

SERIES_KEYS = ["store_id", "category"]
