"""LSTM forecasting as Spark jobs: one model per target, trained in parallel.

Each task receives one target's ordered panel rows (bounded by the length
of the calendar) and cuts the 60-row frames itself, so the frames, which
would multiply the data by 60, never cross a shuffle.  Models are rows of a
DataFrame (weights as an array), so they can be stored, joined and scored
on executors.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barline.models import lstm_kernel as K
from barline.session import ship_package, task_slots

MODEL_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("n_samples", T.LongType()),
    T.StructField("n_features", T.IntegerType()),
    T.StructField("length", T.IntegerType()),
    T.StructField("epochs", T.IntegerType()),
    T.StructField("seed", T.LongType()),
    T.StructField("loss", T.ArrayType(T.DoubleType())),
    T.StructField("val_loss", T.ArrayType(T.DoubleType())),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("prediction", T.DoubleType()),
])


def target_seed(seed: int, target: str) -> int:
    """Seed of one target's model: the job seed mixed with a stable hash of the name."""
    return (int(seed) * 1_000_003 + zlib.crc32(target.encode("utf-8"))) % (2 ** 31)


def _matrix(series: pd.Series) -> np.ndarray:
    return np.array([np.asarray(v, dtype=float) for v in series], dtype=float)


def _trainer(length: int, epochs: int, batch: int, seed: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        target = pdf["target"].iloc[0]
        feats = K.fill_gaps(_matrix(pdf["features"]))
        labels = pdf["label"].to_numpy(dtype=float)
        x = K.frames_from_rows(feats, length)
        y = labels[length:]
        keep = ~np.isnan(y)
        x, y = x[keep], y[keep]
        s = target_seed(seed, target)
        if len(y) < 2:
            return pd.DataFrame(columns=[f.name for f in MODEL_SCHEMA.fields])
        params, loss, val = K.train(x, y, epochs=epochs, batch=batch, seed=s)
        return pd.DataFrame([{"target": target, "n_samples": len(y), "n_features": feats.shape[1],
                              "length": length, "epochs": epochs, "seed": s, "loss": loss,
                              "val_loss": val, "weights": K.flatten(params).tolist()}])
    return fit


def fit_lstm(rows: DataFrame, length: int = 60, epochs: int = 20, batch: int = 32,
             seed: int = 0) -> DataFrame:
    """Train one network per target on its training rows.

    ``rows``: ``target, trade_date, features array<double> (NULL allowed),
    label``, the training dates of each target.  Samples are the frames of
    ``length`` rows before each date from the ``length``-th on, labelled by
    the target at that date; samples without a label are skipped.
    """
    ship_package(rows.sparkSession)
    data = rows.select("target", "trade_date", "features", "label")
    return data.repartition(task_slots(rows.sparkSession), "target").groupBy("target") \
        .applyInPandas(_trainer(length, epochs, batch, seed), MODEL_SCHEMA)


def _scorer(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    empty = pd.DataFrame({"target": pd.Series([], dtype=str), "trade_date": pd.Series([], dtype=object),
                          "prediction": pd.Series([], dtype=float)})
    if rows.empty or model.empty:
        return empty
    rows = rows.sort_values("trade_date")
    length = int(model["length"].iloc[0])
    feats = K.fill_gaps(_matrix(rows["features"]))
    x = K.frames_from_rows(feats, length)
    if len(x) == 0:
        return empty
    params = K.unflatten(np.asarray(model["weights"].iloc[0], dtype=float), int(model["n_features"].iloc[0]))
    pred, _ = K.forward(params, x)
    return pd.DataFrame({"target": rows["target"].iloc[0], "trade_date": rows["trade_date"].iloc[length:],
                         "prediction": pred})


def predict_lstm(models: DataFrame, rows: DataFrame) -> DataFrame:
    """One-step predictions for every frame of each target's scoring rows.

    ``rows``: ``target, trade_date, features``, the scoring dates in order;
    the first ``length`` dates only feed frames.  Rows and models are
    co-grouped by target, so each model's weights reach its task once
    instead of riding on every row.
    """
    ship_package(rows.sparkSession)
    slots = task_slots(rows.sparkSession)
    data = rows.select("target", "trade_date", "features").repartition(slots, "target")
    m = models.select("target", "length", "n_features", "weights").repartition(slots, "target")
    return data.groupBy("target").cogroup(m.groupBy("target")).applyInPandas(_scorer, PREDICTION_SCHEMA)


def loss_history(models: DataFrame) -> DataFrame:
    """Training and validation loss per epoch of every model."""
    pairs = F.posexplode(F.arrays_zip("loss", "val_loss")).alias("epoch", "l")
    return models.select("target", pairs).select(
        "target", (F.col("epoch") + 1).cast("int").alias("epoch"),
        F.col("l.loss").alias("loss"),
        F.when(~F.isnan("l.val_loss"), F.col("l.val_loss")).alias("val_loss"))
