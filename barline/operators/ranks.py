"""Numbering all rows of a table in a total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barline.session import checkpoint_root


def numbered(df: DataFrame, order: Sequence[str | Column], name: str = "place") -> DataFrame:
    """Add a column ``name`` that numbers all rows by ``order``, from 0.

    The rows are sorted in ranges, and every range starts where those before it
    end, so no task holds more than one range.  Give ``order`` enough columns to
    tell rows apart: equal rows share a range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The ranges are stored, because a repeated sort may draw other limits.
    rows = (df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
            .withColumn("_range", F.spark_partition_id())
            .withColumn("_within", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
            .checkpoint())
    # One row for each range.
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range")) - F.col("_size")
    starts = sizes.select("_range", before.alias("_before"))
    return rows.join(F.broadcast(starts), "_range").select(
        *[F.col(f"`{c}`") for c in df.columns], (F.col("_before") + F.col("_within")).alias(name))
