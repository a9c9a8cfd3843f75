"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count of a side that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def join_small_side(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Join ``big`` with a side that is usually small.

    The small side is counted first (a cheap job that stops after ``max_rows + 1`` rows),
    unless the caller already knows its row count (``known_rows``).
    Under the bound it is broadcast, so the big side is joined where it lies with no
    shuffle. Over the bound the join is left to the planner: a shuffled join whose
    skewed partitions adaptive execution splits.
    """
    rows = known_rows if known_rows is not None else small.limit(max_rows + 1).count()
    if rows <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)
