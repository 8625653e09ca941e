"""ARIMA per series as Spark jobs.

The differencing order is a pure DataFrame computation (KPSS from window
aggregates).  Likelihood fits and forecasts run per series in
``groupBy(...).applyInPandas``: one series' daily values form a group, which
is bounded by the length of its calendar, and all series fit in parallel.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.models import arima_kernel as K
from barline.session import ship_package, spread_series

# Shortest series the fixed-order fit accepts.
MIN_FIT_VALUES = 30


def _bartlett_lags(n: Column) -> Column:
    return F.floor(F.lit(4.0) * F.pow(n / F.lit(100.0), F.lit(0.25))).cast("int")


def kpss_lag_bound(values: DataFrame, key: str = "series_id") -> int:
    """Bartlett lags needed by the longest series (one small aggregate)."""
    longest = values.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    return int(math.floor(4.0 * (longest / 100.0) ** 0.25))


def kpss_by_order(values: DataFrame, key: str = "series_id", order: str = "day",
                  value: str = "value", max_d: int = 2, max_lag: int | None = None) -> DataFrame:
    """KPSS statistic of each series differenced 0..max_d times.

    Output ``(key, d, n, kpss, passed)``; a constant differenced series passes
    with a NULL statistic.  Built from lags, running sums and grouped sums.
    ``max_lag`` bounds the lag columns (default: what the longest series
    needs, found by one aggregate).
    """
    lags_needed = kpss_lag_bound(values, key) if max_lag is None else max_lag
    top = max(1, lags_needed)
    w = Window.partitionBy(key).orderBy(order)
    # Every value becomes a row for each number of differences.
    base = spread_series(values.select(key, order, F.col(value).alias("z0")), key, (max_d + 1) * values.count())
    for d in range(1, max_d + 1):
        base = base.withColumn(f"z{d}", F.col(f"z{d - 1}") - F.lag(f"z{d - 1}").over(w))
    stack = ", ".join(f"{d}, z{d}" for d in range(max_d + 1))
    long = base.selectExpr(key, order, f"stack({max_d + 1}, {stack}) as (d, z)").where("z is not null")
    g = Window.partitionBy(key, "d")
    go = g.orderBy(order)
    e = F.col("z") - F.avg("z").over(g)
    framed = long.withColumn("e", e).withColumn(
        "s", F.sum("e").over(go.rowsBetween(Window.unboundedPreceding, 0)))
    lags = {f"l{j}": F.lag("e", j).over(go) for j in range(1, top + 1)}
    framed = framed.withColumns(lags)
    agg = framed.groupBy(key, "d").agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("z") == F.min("z")).alias("constant"),
        F.sum(F.col("s") * F.col("s")).alias("ss"),
        F.sum(F.col("e") * F.col("e")).alias("g0"),
        *[F.sum(F.col("e") * F.col(f"l{j}")).alias(f"g{j}") for j in range(1, top + 1)],
    )
    lag_n = _bartlett_lags(F.col("n"))
    long_var = F.col("g0")
    for j in range(1, top + 1):
        wj = F.lit(1.0) - F.lit(float(j)) / (lag_n + F.lit(1.0))
        long_var = long_var + F.when(lag_n >= j, F.lit(2.0) * wj * F.coalesce(F.col(f"g{j}"), F.lit(0.0))) \
            .otherwise(F.lit(0.0))
    s2 = long_var / F.col("n")
    guard = F.when(lag_n > top, F.raise_error(F.lit("series too long for the KPSS lag bound")))
    stat = F.when(~F.col("constant") & (s2 > 0), F.col("ss") / (F.col("n") * F.col("n") * s2))
    return agg.select(key, "d", "n", F.coalesce(guard, stat).alias("kpss")).withColumn(
        "passed", F.col("kpss").isNull() | (F.col("kpss") <= F.lit(K.KPSS_CRITICAL)))


def differencing_order(values: DataFrame, key: str = "series_id", order: str = "day",
                       value: str = "value", max_d: int = 2, min_values: int = 3,
                       max_lag: int | None = None) -> DataFrame:
    """Per series the smallest ``d`` (0..max_d) whose differences pass KPSS at 5%,
    else ``max_d``; with the statistic and the number of values at that ``d``."""
    stats = kpss_by_order(values, key, order, value, max_d, max_lag)
    per = stats.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("d", "passed", "kpss", "n"))).alias("_all"),
        F.max(F.when(F.col("d") == 0, F.col("n"))).alias("_n0"))
    first_pass = F.filter("_all", lambda x: x["passed"])
    pick = F.when(F.size(first_pass) > 0, first_pass[0]).otherwise(F.element_at("_all", -1))
    return per.where(F.col("_n0") >= min_values).select(
        key, pick["d"].cast("int").alias("d"), pick["kpss"].alias("kpss"), pick["n"].cast("long").alias("n"))


FIT_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("phi", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("status", T.StringType()),
    # Where forecasts start: the last value, and the difference expected to follow it.
    T.StructField("last_value", T.DoubleType()),
    T.StructField("next_diff", T.DoubleType()),
])


def _ordered(pdf: pd.DataFrame, order: str, value: str) -> np.ndarray:
    return pdf.sort_values(order)[value].to_numpy(dtype=float)


def _fit_arima111(key: str, order: str, value: str):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _ordered(pdf, order, value)
        found = {"series_id": pdf[key].iloc[0], "n": len(y)}
        if len(y) < MIN_FIT_VALUES:
            found["status"] = "short"
        elif K.unbounded_likelihood(np.diff(y), np.abs(y).max()):
            found["status"] = "constant"
        else:
            phi, theta, s2, ll = K.fit_arma11(np.diff(y))
            found |= {"phi": phi, "theta": theta, "sigma2": s2, "loglik": ll, "status": "ok",
                      "last_value": y[-1], "next_diff": K.arma11_at(np.diff(y), phi, theta)[2]}
        return pd.DataFrame([found], columns=FIT_SCHEMA.fieldNames())
    return fit


def fit_arima111(values: DataFrame, key: str = "series_id", order: str = "day",
                 value: str = "value") -> DataFrame:
    """ARIMA(1,1,1) without constant per series, by exact Gaussian likelihood.

    ``status`` is ``short`` below the least number of values and ``constant`` where
    the likelihood has no upper bound; both leave the estimates null."""
    ship_package(values.sparkSession)
    rows = values.select(key, order, value)
    return spread_series(rows, key, values.count()).groupBy(key).applyInPandas(_fit_arima111(key, order, value), FIT_SCHEMA)


def forecast_arima111(fits: DataFrame, steps: DataFrame, key: str = "series_id") -> DataFrame:
    """Forecasts of fitted ARIMA(1,1,1) models, ``prediction`` and ``std_error`` for each row of ``steps``.

    ``steps`` has the series' key and ``step``, numbered from 1 after its last value.
    A model of this order forecasts differences that shrink by ``phi`` each day, so the
    fitted state is all it takes.  Series without a fit of status ``ok`` get no rows.
    """
    def shrinking(n: Column) -> Column:
        return (F.lit(1.0) - F.pow("phi", n)) / (F.lit(1.0) - F.col("phi"))

    ok = fits.where(F.col("status") == "ok").select(key, "phi", "theta", "sigma2", "last_value", "next_diff")
    # Weight of the error made so many days before the day forecast.
    weight = F.lit(1.0) + (F.col("phi") + F.col("theta")) * shrinking(F.col("step") - 1)
    so_far = Window.partitionBy(key).orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return (steps.join(ok, key)
            .withColumns({"prediction": F.col("last_value") + F.col("next_diff") * shrinking(F.col("step")),
                          "std_error": F.sqrt(F.col("sigma2") * F.sum(weight * weight).over(so_far))})
            .select(*steps.columns, "prediction", "std_error"))


ORDER_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
])


def _search(key: str, order: str, value: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _ordered(pdf, order, value)
        d = int(pdf["d"].iloc[0])
        x = np.diff(y, n=d) if d else y
        sid = pdf[key].iloc[0]
        if len(x) < 10:
            return pd.DataFrame(columns=[f.name for f in ORDER_SCHEMA.fields])
        trace, (bp, bq) = K.stepwise_orders(x, mean=(d == 0))
        return pd.DataFrame([{"series_id": sid, "d": d, "p": p, "q": q,
                              "aic": a if math.isfinite(a) else None,
                              "chosen": (p, q) == (bp, bq)} for p, q, a in trace])
    return run


def select_orders(values: DataFrame, orders: DataFrame, key: str = "series_id",
                  order: str = "day", value: str = "value") -> DataFrame:
    """Stepwise ARIMA order search per series, one row per candidate tried."""
    ship_package(values.sparkSession)
    rows = values.select(key, order, value).join(orders.select(key, "d"), key)
    return spread_series(rows, key, values.count()).groupBy(key).applyInPandas(_search(key, order, value), ORDER_SCHEMA)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("series_id", T.LongType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
    T.StructField("term", T.StringType()),
    T.StructField("coef", T.DoubleType()),
    T.StructField("std_err", T.DoubleType()),
    T.StructField("n_obs", T.LongType()),
    T.StructField("loglik", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("bic", T.DoubleType()),
    T.StructField("hqic", T.DoubleType()),
    T.StructField("ljung_box_q", T.DoubleType()),
    T.StructField("jarque_bera", T.DoubleType()),
    T.StructField("skew", T.DoubleType()),
    T.StructField("kurtosis", T.DoubleType()),
    T.StructField("het_ratio", T.DoubleType()),
])


def _std_errors(x: np.ndarray, mu: float, phi, theta, mean: bool) -> np.ndarray:
    """Standard errors from a finite-difference Hessian of the log-likelihood."""
    v = np.r_[[mu] if mean else [], phi, theta]
    k = len(v)
    if k == 0:
        return np.array([])
    p = len(phi)

    def ll(u):
        m = u[0] if mean else 0.0
        o = 1 if mean else 0
        return K.arma_fit_quality(x - m, u[o:o + p], u[o + p:])[0]

    h = 1e-4
    hess = np.empty((k, k))
    for i in range(k):
        for j in range(k):
            ei, ej = np.eye(k)[i] * h, np.eye(k)[j] * h
            hess[i, j] = (ll(v + ei + ej) - ll(v + ei - ej) - ll(v - ei + ej) + ll(v - ei - ej)) / (4 * h * h)
    try:
        cov = np.linalg.inv(-hess)
        return np.sqrt(np.where(np.diag(cov) > 0, np.diag(cov), np.nan))
    except np.linalg.LinAlgError:
        return np.full(k, np.nan)


def _summaries(key: str, order: str, value: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _ordered(pdf, order, value)
        d, p, q = (int(pdf[c].iloc[0]) for c in ("d", "p", "q"))
        x = np.diff(y, n=d) if d else y
        mean = d == 0
        mu, phi, theta, s2, ll = K.fit_arma(x, p, q, mean)
        _, _, resid = K.arma_loglik(x - mu, phi, theta)
        n = len(x)
        k = p + q + (1 if mean else 0) + 1
        se = _std_errors(x, mu, phi, theta, mean)
        r = resid[~np.isnan(resid)]
        rc = r - r.mean()
        m2 = float(np.mean(rc ** 2))
        skew = float(np.mean(rc ** 3) / m2 ** 1.5) if m2 > 0 else None
        kurt = float(np.mean(rc ** 4) / m2 ** 2) if m2 > 0 else None
        jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0) if skew is not None else None
        lb = float(n * (n + 2) * (np.sum(rc[1:] * rc[:-1]) / np.sum(rc * rc)) ** 2 / (n - 1)) \
            if len(rc) > 2 and np.sum(rc * rc) > 0 else None
        third = max(1, len(r) // 3)
        het = float(np.sum(r[-third:] ** 2) / np.sum(r[:third] ** 2)) if np.sum(r[:third] ** 2) > 0 else None
        terms = (["const"] if mean else []) + [f"ar.L{i + 1}" for i in range(p)] + \
            [f"ma.L{i + 1}" for i in range(q)]
        coefs = ([mu] if mean else []) + list(phi) + list(theta)
        common = {"series_id": pdf[key].iloc[0], "p": p, "d": d, "q": q, "n_obs": n, "loglik": ll,
                  "aic": -2 * ll + 2 * k, "bic": -2 * ll + k * math.log(n),
                  "hqic": -2 * ll + 2 * k * math.log(math.log(n)), "ljung_box_q": lb,
                  "jarque_bera": jb, "skew": skew, "kurtosis": kurt, "het_ratio": het}
        rows = [{**common, "term": t, "coef": float(c), "std_err": float(e) if np.isfinite(e) else None}
                for t, c, e in zip(terms, coefs, se)]
        rows.append({**common, "term": "sigma2", "coef": s2, "std_err": None})
        return pd.DataFrame(rows)
    return run


def summarize_fits(values: DataFrame, chosen: DataFrame, key: str = "series_id",
                   order: str = "day", value: str = "value") -> DataFrame:
    """Fit each series at its chosen order and report coefficients and diagnostics."""
    ship_package(values.sparkSession)
    rows = values.select(key, order, value).join(chosen.select(key, "p", "d", "q"), key)
    return spread_series(rows, key, values.count()).groupBy(key).applyInPandas(_summaries(key, order, value), SUMMARY_SCHEMA)


AUTO_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("p", T.IntegerType()),
    T.StructField("d", T.IntegerType()),
    T.StructField("q", T.IntegerType()),
])


def _auto(order: str, value: str):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _ordered(pdf, order, value)
        h = int(pdf["horizon"].iloc[0])
        target = pdf["target"].iloc[0]
        if len(y) < 10 or h < 1:
            return pd.DataFrame(columns=[f.name for f in AUTO_SCHEMA.fields])
        d = K.choose_d(y)
        x = np.diff(y, n=d) if d else y
        _, (p, q) = K.stepwise_orders(x, mean=(d == 0))
        mu, phi, theta, _, _ = K.fit_arma(x, p, q, mean=(d == 0))
        diffs = mu + K.arma_forecast(x - mu, phi, theta, h)
        levels = K.integrate(y, diffs, d) if d else diffs
        return pd.DataFrame({"target": target, "step": np.arange(1, h + 1, dtype=np.int32),
                             "prediction": levels, "p": p, "d": d, "q": q})
    return run


def auto_arima_forecast(values: DataFrame, horizons: DataFrame, order: str = "day",
                        value: str = "value") -> DataFrame:
    """Per target: choose d by KPSS and (p, q) by stepwise AIC, fit by exact
    likelihood (a constant only when d = 0) and forecast ``horizon`` steps."""
    ship_package(values.sparkSession)
    rows = values.select("target", order, value).join(horizons.select("target", "horizon"), "target")
    return spread_series(rows, "target", values.count()).groupBy("target").applyInPandas(_auto(order, value), AUTO_SCHEMA)


__all__ = [
    "auto_arima_forecast", "differencing_order", "fit_arima111", "forecast_arima111",
    "kpss_by_order", "select_orders", "summarize_fits",
]
