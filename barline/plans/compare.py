"""The whole forecasting job and the action entry point."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.functions import error_metrics
from barline.plans import arima, bars, forecasts, linear, lstm, panel
from barline.session import source_store


def panel_actuals(spark: SparkSession, root: str) -> DataFrame:
    """Each core stock's processed close on the panel's test dates."""
    lab = panel.stored_panel(spark, root).where(F.col("split") == "test")
    per_target = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("actual"))
                                     for t in panel.TARGETS])).alias("_t")
    return lab.select("trade_date", per_target).select("_t.target", "trade_date", "_t.actual")


def compare_forecast_methods(spark: SparkSession, root: str) -> DataFrame:
    """Split the panel, run the linear, ARIMA and LSTM forecasts for every core stock
    and score all three on the test dates each one forecast, in scaled units.

    Metrics are written to the store (overwriting) and returned, one row per
    method and target; ``n`` tells on how many dates each method was scored.
    """
    runs = [linear.linear_forecast_run(spark, root),
            arima.arima_forecast_run(spark, root),
            lstm.lstm_forecast_run(spark, root)]
    preds = runs[0].unionByName(runs[1]).unionByName(runs[2])
    pairs = preds.join(panel_actuals(spark, root), ["target", "trade_date"])
    scored = pairs.where(F.col("actual").isNotNull() & F.col("prediction").isNotNull()) \
        .groupBy("method", "target").agg(*error_metrics("actual", "prediction"))
    path = source_store(spark, root, "metrics", "method_comparison")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _actions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        "collect": panel.read_wide_export,
        "land": bars.land_bar_files,
        "prepare": panel.build_processed_panel,
        "linear": linear.linear_forecast_run,
        "arima": arima.arima_forecast_run,
        "lstm": lstm.lstm_forecast_run,
        "evaluate": forecasts.evaluate_forecast_run,
    }


ACTIONS = tuple(_actions())


def dispatch_action(spark: SparkSession, root: str, action: str = "evaluate") -> DataFrame:
    """Run one named project action as the entry point of its job.

    Actions: collect (the wide quote export as long bars), land (land bar
    files), prepare (processed panel), linear, ARIMA and LSTM (forecast runs)
    and evaluate (score landed forecasts).  Names ignore case; an unknown
    action is an error naming the known ones.
    """
    jobs = _actions()
    key = action.strip().lower()
    if key not in jobs:
        raise ValueError(f"unknown action {action!r}; known actions: {', '.join(ACTIONS)}")
    return jobs[key](spark, root)
