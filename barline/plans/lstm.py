"""LSTM jobs over the processed panel: training, loss history, prediction, the full run."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barline.models import lstm
from barline.plans import panel as pj
from barline.plans.linear import panel_vectors
from barline.session import source_store
from barline.sources.forecasts import store_run

LSTM_METHOD = "LSTM"
EPOCHS = 20
BATCH = 32
SEED = 0


def _vectors(spark: SparkSession, root: str) -> DataFrame:
    return panel_vectors(pj.stored_panel(spark, root))


def fingerprint(rows: DataFrame) -> str:
    """A content key of the training rows: row count and XOR of row hashes.

    Rows are unique per target and date, so the key does not depend on row
    order or partitioning, and any changed value changes it.
    """
    agg = rows.agg(F.count(F.lit(1)).alias("n"),
                   F.bit_xor(F.xxhash64("target", "trade_date", "label", "features")).alias("h")).first()
    return f"{agg['n']}-{(agg['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def stored_models(spark: SparkSession, root: str) -> DataFrame:
    """The trained networks of the current training rows, trained at most once.

    Models are stored under a key made of the training rows' fingerprint and
    the training settings; when that table already exists (a previous job in
    this store trained on identical rows) it is read instead of retraining.
    """
    train = _vectors(spark, root).where(F.col("split") == "train")
    key = f"{fingerprint(train)}-e{EPOCHS}-b{BATCH}-s{SEED}"
    path = source_store(spark, root, "models", "lstm", key)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        pass
    lstm.fit_lstm(train, pj.FRAME_LENGTH, EPOCHS, BATCH, SEED).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_lstm_models(spark: SparkSession, root: str) -> DataFrame:
    """Per core stock, a two-layer LSTM trained on 60-day frames for 20 epochs (stored)."""
    return stored_models(spark, root).select(
        "target", "n_samples", "epochs", "seed",
        F.element_at("loss", -1).alias("final_loss"),
        F.element_at("val_loss", -1).alias("final_val_loss"),
        F.size("weights").alias("n_weights"), "weights")


def lstm_loss_history(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation loss per epoch of every trained network."""
    return lstm.loss_history(stored_models(spark, root))


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    models = stored_models(spark, root)
    test = _vectors(spark, root).where(F.col("split") == "test")
    return lstm.predict_lstm(models, test)


def predict_lstm(spark: SparkSession, root: str) -> DataFrame:
    """One-step forecast of each core stock's processed close for each scoring frame."""
    return _predictions(spark, root)


def lstm_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Train, forecast every test date after the first 60, and write the forecasts."""
    preds = _predictions(spark, root).select(F.lit(LSTM_METHOD).alias("method"), "target",
                                            "trade_date", "prediction")
    return store_run(spark, preds, pj.panel_store(spark, root, "forecasts", LSTM_METHOD))
