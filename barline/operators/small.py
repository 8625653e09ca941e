"""Broadcasting small sides only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barline.session import checkpoint_root

# Largest table, in rows, that is ever shipped whole to every task.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       materialize: bool = False) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    With ``materialize`` the table is first written to the shared checkpoint
    folder, so the count and the later join read the same stored rows instead
    of computing them twice.  A table over the limit is returned unmarked and
    joins by shuffle.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
