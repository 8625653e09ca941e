"""Jobs over landed forecasts and stored metrics: storing, pairing and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.operators import evaluate
from barline.plans.common import current, instruments
from barline.session import source_store
from barline.sources import forecasts as fc
from barline.sources import metrics as mt
from barline.tables import load_table

METRIC_KEY = ["run_id", "method", "series_id", "target"]
# Methods whose stored forecasts the dashboard expects for every stock.
REQUESTED_METHODS = ["LSTM", "ARIMA", "VAR"]


def landed_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "landed_forecasts")


def write_forecasts_by_key(spark: SparkSession, root: str) -> DataFrame:
    """Store landed forecasts partitioned by cleaned method and target, replacing
    only the partitions being rewritten; return the stored rows."""
    return fc.store_forecasts(spark, landed_forecasts(spark, root),
                              source_store(spark, root, "forecasts", "landed"))


def load_available_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """For each requested method and stock, whether stored forecasts exist and how many."""
    stocks = instruments(spark, root, "series_id", "symbol", "kind").where(F.col("kind") == "stock")
    methods = F.explode(F.array(*[F.lit(m) for m in REQUESTED_METHODS]))
    requested = stocks.select(methods.alias("method"), "series_id",
                              F.concat(F.col("symbol"), F.lit("_Close")).alias("target"))
    stored = evaluate.clean_forecasts(landed_forecasts(spark, root), dedupe=False)
    return fc.availability(requested, stored, ["method", "series_id"])


def pair_forecasts_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Each landed forecast with the actual close of its series on the forecast day."""
    cleaned = evaluate.clean_forecasts(landed_forecasts(spark, root), dedupe=False)
    return evaluate.pair_with_actuals(cleaned, current(spark, root))


def scored_pairs(spark: SparkSession, root: str) -> DataFrame:
    cleaned = evaluate.clean_forecasts(landed_forecasts(spark, root), dedupe=True)
    return evaluate.pair_with_actuals(cleaned, current(spark, root))


def evaluate_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """MSE, RMSE, MAE and R2 per run, method and target; written as the metrics table."""
    metrics = evaluate.score(scored_pairs(spark, root), METRIC_KEY)
    path = source_store(spark, root, "metrics", "forecast_runs")
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def evaluate_on_common_dates(spark: SparkSession, root: str) -> DataFrame:
    """Scores of each run's methods on only the days all of them forecast."""
    pairs = scored_pairs(spark, root).where(
        F.col("prediction").isNotNull() & F.col("actual").isNotNull())
    return evaluate.score(evaluate.common_dates(pairs), METRIC_KEY)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, "run_metrics")


def merge_metric_parts(spark: SparkSession, root: str) -> DataFrame:
    """All metric part rows, merged by column name with repeats kept; empty is an error."""
    return mt.require_rows(mt.merge_parts([run_metrics(spark, root)]))


def dashboard_metric_series(spark: SparkSession, root: str) -> DataFrame:
    """Merged metric rows unpivoted into one series per method and metric."""
    return mt.metric_series(merge_metric_parts(spark, root))


def list_metric_methods(spark: SparkSession, root: str) -> DataFrame:
    """Forecast methods present in the stored metrics, with their row counts."""
    return mt.methods_present(run_metrics(spark, root))
