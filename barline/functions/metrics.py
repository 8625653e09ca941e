"""Forecast error metrics as aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_metrics(actual: str = "actual", prediction: str = "prediction") -> list[Column]:
    """n, MSE, RMSE, MAE and R2 of paired rows, for one ``groupBy(...).agg``.

    R2 is ``1 - SSE / SST`` over the same rows (it can be negative), NULL when
    the actual values are constant.  Spark's ``regr_r2`` is a squared
    correlation and is not this quantity.
    """
    e = F.col(actual) - F.col(prediction)
    var_y = F.var_pop(actual)
    mse = F.avg(e * e)
    return [
        F.count(F.lit(1)).alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.when(var_y > 0, F.lit(1.0) - mse / var_y).alias("r2"),
    ]
