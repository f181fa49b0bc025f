"""Size-checked broadcasting.

A side is broadcast only after counting shows it is below a row limit; beyond
it the join is left to the planner (sort-merge with adaptive skew handling).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The side is checkpointed first, so the count and the join read the same
    rows and the side is computed only once.
    """
    checked = df.checkpoint(eager=True)
    if checked.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(checked)
    return checked
