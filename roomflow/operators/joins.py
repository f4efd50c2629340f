"""Joins against small exception sets, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest exception set, in rows, shipped to every executor.  The sets this is
# used for hold keys of a few fixed-width columns, so this bounds the
# broadcast at a few hundred megabytes.
BROADCAST_ROW_LIMIT = 5_000_000


def _broadcastable(small: DataFrame, limit_rows: int) -> bool:
    # Count at most limit_rows + 1 rows: the check itself stays cheap.
    return small.limit(limit_rows + 1).count() <= limit_rows


def broadcast_if_small(small: DataFrame, limit_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast when its counted rows fit the limit;
    otherwise returned as is, for a partitioned join."""
    return F.broadcast(small) if _broadcastable(small, limit_rows) else small


def anti_join_small(
    big: DataFrame, small: DataFrame, keys: list[str], limit_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Rows of ``big`` whose ``keys`` are not in ``small``.

    ``small`` is broadcast when its measured row count is within the limit,
    which keeps ``big`` (page bodies, records) from being shuffled; beyond it
    the join falls back to a shuffle join.
    """
    small = small.select(*keys)
    if _broadcastable(small, limit_rows):
        return big.join(F.broadcast(small), keys, "left_anti")
    return big.join(small, keys, "left_anti")


def semi_join_small(
    big: DataFrame, small: DataFrame, keys: list[str], limit_rows: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """Rows of ``big`` whose ``keys`` are in ``small``, broadcast as above."""
    small = small.select(*keys)
    if _broadcastable(small, limit_rows):
        return big.join(F.broadcast(small), keys, "left_semi")
    return big.join(small, keys, "left_semi")
