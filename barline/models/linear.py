"""Ordinary least squares per target, fitted by a distributed QR reduction.

Every partition reduces its rows ``[1, x, y]`` to the triangular factor R of
a QR decomposition (a ``(k + 2)``-square matrix, however many rows it saw);
the factors of all partitions are stacked and reduced again per target.
Only these small factors cross the shuffle, and no normal equations are
formed, so the fit keeps the accuracy of a QR solve on ill-conditioned
panels.  Coefficients and the in-sample R2 follow from the final factor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.operators.small import broadcast_if_small
from barline.session import ship_package, task_slots

MODEL_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("train_r2", T.DoubleType()),
])

_FACTOR_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("r", T.ArrayType(T.DoubleType())),
])


def _reduce(r: np.ndarray | None, block: np.ndarray) -> np.ndarray:
    stacked = block if r is None else np.vstack([r, block])
    return np.linalg.qr(stacked, mode="r")


def _partial_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    factors: dict[str, list] = {}
    for pdf in batches:
        for target, part in pdf.groupby("target", sort=False):
            x = np.vstack(part["features"].to_numpy()).astype(float)
            z = np.column_stack([np.ones(len(part)), x, part["label"].to_numpy(dtype=float)])
            r, n = factors.get(target, (None, 0))
            factors[target] = (_reduce(r, z), n + len(part))
    for target, (r, n) in factors.items():
        yield pd.DataFrame({"target": target, "n": n, "row": np.arange(r.shape[0], dtype=np.int32),
                            "r": list(r)})


def solve_factor(r: np.ndarray, n: int) -> tuple[float, np.ndarray, float | None] | None:
    """Coefficients from the R factor of ``[1, x, y]``; None when the design is rank deficient."""
    k = r.shape[1] - 1
    rxx, rxy = r[:k, :k], r[:k, k]
    if rxx.shape[0] < k:
        return None
    s = np.linalg.svd(rxx, compute_uv=False)
    if s[0] == 0 or s[-1] <= s[0] * max(n, k) * np.finfo(float).eps:
        return None
    beta = np.linalg.solve(rxx, rxy)
    sse = float(r[k, k] ** 2) if r.shape[0] > k else 0.0
    sst = float(np.linalg.qr(r[:, [0, k]], mode="r")[1, 1] ** 2)
    r2 = 1.0 - sse / sst if sst > 0 else None
    return float(beta[0]), beta[1:], r2


def _solve_group(min_rows: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        target = pdf["target"].iloc[0]
        n = int(pdf.loc[pdf["row"] == 0, "n"].sum())
        r = _reduce(None, np.vstack(pdf["r"].to_numpy()).astype(float))
        fit = solve_factor(r, n) if n >= min_rows else None
        if fit is None:
            return pd.DataFrame(columns=[f.name for f in MODEL_SCHEMA.fields])
        intercept, coef, r2 = fit
        return pd.DataFrame({"target": [target], "n_train": [n], "intercept": [intercept],
                             "coefficients": [coef.tolist()], "train_r2": [r2]})
    return solve


def fit_ols(rows: DataFrame, n_features: int, min_rows: int | None = None) -> DataFrame:
    """Least squares with an unpenalised intercept, one model row per target.

    ``rows`` holds ``target, features array<double>, label`` with no NULL in
    either.  A target with fewer than ``min_rows`` rows (default: one more
    than the number of parameters) or a rank-deficient design gets no row.
    """
    need = (n_features + 2) if min_rows is None else min_rows
    ship_package(rows.sparkSession)
    partial = rows.select("target", "features", "label").mapInPandas(_partial_factors, _FACTOR_SCHEMA)
    return partial.repartition(task_slots(rows.sparkSession), "target").groupBy("target") \
        .applyInPandas(_solve_group(need), MODEL_SCHEMA)


def _shared_factors(columns: int, uses: dict[str, list[int]]):
    """Reduce rows to the factor of all columns, which every target shares.

    A row with missing values still counts for the targets that do not use them;
    such rows are reduced for each target apart.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors: dict[str | None, tuple[int, np.ndarray]] = {}

        def add(target: str | None, rows: np.ndarray) -> None:
            if len(rows):
                n, r = factors.get(target, (0, None))
                factors[target] = n + len(rows), _reduce(r, np.column_stack([np.ones(len(rows)), rows]))

        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, columns)
            missing = np.isnan(rows)
            whole = ~missing.any(1)
            add(None, rows[whole])
            for target, own in uses.items():
                part = ~whole & ~missing[:, own].any(1)
                add(target, np.where(missing, 0.0, rows)[part])
        for target, (n, r) in factors.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([target], pa.string()), pa.array([n], pa.int64()), pa.array([r.ravel().tolist()], pa.list_(pa.float64()))],
                ["target", "n", "r"])
    return reduce


def fit_ols_wide(rows: DataFrame, equations: dict[str, tuple[str, list[str]]], min_rows: int | None = None) -> DataFrame:
    """Least squares of several columns of one table, each on its own choice of others.

    ``equations`` names, for each target, its label column and its feature columns.
    The table is reduced once, to the triangular factor of all columns in use; a
    target's own factor follows from that by taking its columns and reducing again.
    Rows with a NULL (or NaN) in a target's columns are left out for that target.  The
    result is that of ``fit_ols``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    used = list(dict.fromkeys(c for label, features in equations.values() for c in [*features, label]))
    places = {t: [used.index(c) for c in [*features, label]] for t, (label, features) in equations.items()}
    values = F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float("nan"))) for c in used])
    # One factor for each task, and one more for each target that uses rows with missing values.
    partial = rows.select(values).mapInArrow(_shared_factors(len(used), places), "target string, n long, r array<double>")

    def solve(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        own = [0, *(i + 1 for i in places[key[0]])]
        n = int(pdf["n"].sum())
        r = _reduce(None, np.vstack([np.reshape(x, (-1, len(used) + 1)) for x in pdf["r"]])[:, own])
        fit = solve_factor(r, n) if n >= (len(own) if min_rows is None else min_rows) else None
        found = [] if fit is None else [(key[0], n, fit[0], fit[1].tolist(), fit[2])]
        return pd.DataFrame(found, columns=MODEL_SCHEMA.fieldNames())

    every = F.when(F.col("target").isNull(), F.array(*map(F.lit, places))).otherwise(F.array("target"))
    return (partial.select(F.explode(every).alias("target"), "n", "r").repartition(task_slots(spark), "target")
            .groupBy("target").applyInPandas(solve, MODEL_SCHEMA))


def predict(models: DataFrame, vectors: DataFrame) -> DataFrame:
    """``intercept + coefficients . features`` for every vector of a fitted target.

    The models table has one row per target; it is broadcast after a size
    check (pass stored or checkpointed models so the check does not refit).
    The dot product is a JVM-side array expression.
    """
    dot = F.aggregate(F.zip_with("coefficients", "features", lambda a, b: a * b),
                      F.lit(0.0), lambda acc, v: acc + v)
    small = broadcast_if_small(models.select("target", "intercept", "coefficients"))
    return vectors.join(small, "target") \
        .withColumn("prediction", F.col("intercept") + dot) \
        .drop("intercept", "coefficients")


RIDGE_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("penalty", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("validation_mse", T.DoubleType()),
    T.StructField("test_mse", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
])


def _fit_ridge(r: np.ndarray, penalty: float) -> np.ndarray:
    """Coefficients from the factor of ``[1, x, y]`` with a penalty on all but the intercept."""
    k = r.shape[1] - 1
    shrink = np.sqrt(penalty) * np.eye(k)[1:]
    return np.linalg.lstsq(np.vstack([r[:, :k], shrink]), np.append(r[:, k], np.zeros(k - 1)), rcond=None)[0]


def validate_ridge(rows: DataFrame, penalties: Sequence[float]) -> DataFrame:
    """Validate ridge penalties in time order, one row per target and penalty.

    ``rows``: ``target, block, features, label`` without NULLs.  Blocks 0, 1, ... divide
    the training rows by time; rows of the block -1 are for the test.  Each block but the
    first is predicted by a fit on all blocks before it.  The lowest mean squared
    error chooses the penalty, ties going to the larger one.

    The rows of a block are reduced to one triangular factor, which holds all that a fit
    needs and also the squared error of any coefficients on the block.
    """
    ship_package(rows.sparkSession)
    named = rows.select(F.concat_ws("|", "block", "target").alias("target"), "features", "label")
    factors = named.mapInPandas(_partial_factors, _FACTOR_SCHEMA).withColumn("series", F.substring_index("target", "|", -1))

    def validate(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        block = pdf["target"].str.split("|").str[0].astype(int)
        factor = {b: np.vstack(part["r"].to_numpy()).astype(float) for b, part in pdf.groupby(block)}
        size = pdf[pdf["row"] == 0].groupby(block)["n"].sum()
        test = factor.pop(-1, None)
        n_test = size.pop(-1) if test is not None else 0
        order = sorted(factor)

        def error(r: np.ndarray, beta: np.ndarray) -> float:
            return float(np.sum((r[:, -1] - r[:, :-1] @ beta) ** 2))

        found = []
        for penalty in penalties:
            wrong = sum(error(factor[b], _fit_ridge(np.vstack([factor[a] for a in order[:i]]), penalty))
                        for i, b in enumerate(order) if i)
            tested = error(test, _fit_ridge(np.vstack(list(factor.values())), penalty)) / n_test if n_test else None
            found.append((key[0], penalty, int(size.sum()), wrong / size[order[1:]].sum(), tested))
        best = min(found, key=lambda f: (f[3], -f[1]))
        return pd.DataFrame([(*f, f is best) for f in found], columns=RIDGE_SCHEMA.fieldNames())

    return (factors.repartition(task_slots(rows.sparkSession), "series").groupBy("series")
            .applyInPandas(validate, RIDGE_SCHEMA))


BACKTEST_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("n_train", T.LongType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("actual", T.DoubleType()),
])


def _expanding(min_rows: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        x = np.vstack(pdf["features"].to_numpy()).astype(float)
        y = pdf["label"].to_numpy(dtype=float)
        z = np.column_stack([np.ones(len(y)), x, y])
        is_test = (pdf["split"] == "test").to_numpy()
        out = []
        r, n = None, 0
        for i in range(len(y)):
            if is_test[i] and n >= min_rows:
                fit = solve_factor(r, n)
                if fit is not None:
                    intercept, coef, _ = fit
                    out.append((pdf["target"].iloc[i], pdf["trade_date"].iloc[i], n,
                                float(intercept + x[i] @ coef), float(y[i])))
            r = _reduce(r, z[i:i + 1])
            n += 1
        return pd.DataFrame(out, columns=[f.name for f in BACKTEST_SCHEMA.fields])
    return run


def expanding_backtest(rows: DataFrame, n_features: int) -> DataFrame:
    """One-step-ahead forecasts refitted at every test date on all earlier rows.

    ``rows``: ``target, trade_date, split, features, label`` with no NULLs.
    Each target's rows (one per date) go to one task, which updates the R
    factor of its design one row at a time, so every refit costs one small
    triangular solve instead of a new regression.
    """
    ship_package(rows.sparkSession)
    data = rows.select("target", "trade_date", "split", "features", "label")
    return data.repartition(task_slots(rows.sparkSession), "target").groupBy("target") \
        .applyInPandas(_expanding(n_features + 2), BACKTEST_SCHEMA)
