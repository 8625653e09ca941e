"""Fixed-length frames of consecutive panel rows, for sequence models.

A panel has no series key, so a plain window over it would run in one task.
Instead dates are numbered and cut into blocks; the last ``length`` rows of
each block are copied into the next block, so every frame lies inside one
block and blocks are independent tasks.  The copy costs ``length / block``
extra rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def block_frames(rows: DataFrame, vec_col: str, length: int = 60, index_col: str = "date_idx",
                 block: int | None = None, frame_col: str = "frame") -> DataFrame:
    """For every row numbered ``t >= length``: the vectors of rows ``t - length .. t - 1``.

    ``rows`` carries a dense number ``index_col`` (0, 1, ...) and an array
    column ``vec_col``; NULL elements are kept.  Output: the input columns of
    row ``t`` plus ``frame`` (oldest first).
    """
    size = block or max(4 * length, 256)
    idx = F.col(index_col)
    own = (idx / size).cast("long")
    blocks = F.when((idx % size) >= size - length, F.array(own, own + 1)).otherwise(F.array(own))
    spread = rows.withColumn("_blk", F.explode(blocks)) \
        .withColumn("_ctx", F.col("_blk") != own)
    w = Window.partitionBy("_blk").orderBy(index_col).rowsBetween(-length, -1)
    framed = spread.withColumn(frame_col, F.collect_list(vec_col).over(w))
    return framed.where(~F.col("_ctx") & (idx >= length)).drop("_blk", "_ctx")
