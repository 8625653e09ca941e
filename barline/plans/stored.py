"""Jobs that start from the stored panel: no series is prepared again, and scoring fits no model."""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barline.functions import nan_to_null
from barline.models.linear import fit_ols
from barline.operators import evaluate
from barline.plans import arima, linear, lstm
from barline.plans import panel as pj
from barline.session import source_store
from barline.sources import forecasts as fc
from barline.tables import is_complete

log = logging.getLogger(__name__)

VAR_METHOD = "var1"

def stored_closes(spark: SparkSession, root: str) -> DataFrame:
    """Date, split label and the core stocks' processed closes, read from the stored train and test sets."""
    return pj.stored_panel(spark, root).select("trade_date", "split", *pj.TARGETS)


def forecast_var(closes: DataFrame, targets: list[str]) -> DataFrame:
    """A first-order vector autoregression of ``targets``, fitted on train dates, over all test dates.

    ``closes`` has one row per date of one calendar: ``trade_date``, ``split`` and a
    column per target.  Neighbouring train dates without a gap in any target are the
    training pairs.  The forecast starts from the last complete train date and is
    fed only its own values.  A rank-deficient design gives no rows.
    """
    now = F.array(*targets)
    calendar = Window.orderBy("trade_date")  # one row per date
    dated = closes.select("trade_date", "split", F.when(F.forall(now, lambda v: v.isNotNull()), now).alias("y"))
    pairs = (dated.withColumns({"features": F.lag("y").over(calendar), "before": F.lag("split").over(calendar)})
             .where("split = 'train' and before = 'train' and y is not null and features is not null"))
    rows = pairs.select("features", F.posexplode("y").alias("target", "label")) \
        .withColumn("target", F.col("target").cast("string"))
    fitted = fit_ols(rows, n_features=len(targets), min_rows=len(targets) + 1)
    model = (fitted.groupBy().agg(F.sort_array(F.collect_list(F.struct(
        F.col("target").cast("int").alias("place"), "intercept", "coefficients"))).alias("equations"))
        .where(F.size("equations") == len(targets)))
    start = (dated.where("split = 'train' and y is not null")
             .agg(F.max(F.struct("trade_date", "y")).alias("start")).where("start is not null"))
    later = (dated.crossJoin(F.broadcast(start)).where(F.col("trade_date") > F.col("start.trade_date"))  # one row
             .groupBy("start").agg(F.sort_array(F.collect_list(F.struct("trade_date", "split"))).alias("dates")))

    def following(y):
        return F.transform("equations", lambda e: e["intercept"] + F.aggregate(
            F.zip_with(e["coefficients"], y, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v))

    path = F.aggregate("dates", F.array(F.col("start.y")),
                       lambda made, _: F.concat(made, F.array(following(F.element_at(made, -1)))))
    steps = (later.crossJoin(F.broadcast(model))  # one row each
             .select(F.explode(F.arrays_zip("dates", F.slice(path, 2, F.size("dates")).alias("y"))).alias("s"))
             .where("s.dates.split = 'test'"))
    names = F.array(*(F.lit(t) for t in targets))
    return (steps.select(F.col("s.dates.trade_date").alias("trade_date"),
                         F.explode(F.arrays_zip(names.alias("target"), F.col("s.y").alias("prediction"))).alias("p"))
            .select(F.lit(VAR_METHOD).alias("method"), "p.target", "trade_date", "p.prediction"))


def var_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Forecast all test dates of the core stocks' closes together, from the end of the stored train set.

    The forecasts are written by method and target, replacing the earlier run."""
    return fc.store_run(spark, forecast_var(stored_closes(spark, root), pj.TARGETS),
                        pj.panel_store(spark, root, "forecasts", VAR_METHOD))


def score_on_test_set(spark: SparkSession, root: str, forecasts: DataFrame, methods: Sequence[str], name: str) -> DataFrame:
    """Score stored forecasts against the stored test set.

    A requested method and target without stored forecasts is logged and left out.
    The metrics replace those of the previous scoring under ``name`` and are returned."""
    wanted = spark.createDataFrame([(m, t) for m in methods for t in pj.TARGETS], "method string, target string")
    for row in fc.availability(wanted, forecasts, ["method", "target"]).where("status = 'missing'").collect():
        log.warning("no stored forecasts of %s for %s", row.method, row.target)
    actual = (stored_closes(spark, root).where("split = 'test'")
              .unpivot(["trade_date"], pj.TARGETS, "target", "actual"))
    known = forecasts.withColumn("prediction", nan_to_null("prediction")).join(wanted, ["method", "target"], "left_semi")
    metrics = evaluate.score(known.join(actual, ["target", "trade_date"]), ["method", "target"])
    path = source_store(spark, root, "metrics", name)
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_stored_runs(spark: SparkSession, root: str, runs: str, methods: list[str]) -> DataFrame:
    """Score the forecasts stored at ``runs`` against the stored test set."""
    return score_on_test_set(spark, root, spark.read.schema(fc.RUN_SCHEMA).parquet(runs), methods, "stored_runs")


# The jobs that forecast the core stocks from the stored train set, by the method that their forecasts are saved under.
SAVED_RUNS = {
    linear.LINEAR_METHOD: linear.linear_forecast_run,
    VAR_METHOD: var_forecast_run,
    arima.ARIMA_METHOD: arima.arima_forecast_run,
    lstm.LSTM_METHOD: lstm.lstm_forecast_run,
}


def score_saved_runs(spark: SparkSession, root: str) -> DataFrame:
    """Score what the four forecasting jobs saved for the present tables; a job that has not run yet is run first."""
    runs = []
    for method, job in SAVED_RUNS.items():
        path = pj.panel_store(spark, root, "forecasts", method)
        if not is_complete(spark, path):
            job(spark, root)
        runs.append(spark.read.schema(fc.RUN_SCHEMA).parquet(path).withColumn("method", F.lower("method")))
    return score_on_test_set(spark, root, functools.reduce(DataFrame.unionByName, runs), [m.lower() for m in SAVED_RUNS], "saved_runs")
