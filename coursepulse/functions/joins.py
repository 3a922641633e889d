"""Join helpers.

A side is broadcast only after its row count was checked against a bound;
beyond the bound the join is left to the planner (sort-merge, with AQE's skew
handling), so growing dimensions never overflow executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Largest row count that is broadcast.  Dimension rows here are a few ids
#: (about 50 bytes), so the bound keeps a broadcast well below 100 MB.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of a small dimension, which
    is cheap next to shuffling the large side of the join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
