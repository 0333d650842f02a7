"""Joins against stored lookup tables whose size is checked before they are broadcast.

A stored lookup (blocklist, offset ledger resume points) is broadcast only after measuring
that it holds at most ``max_broadcast_rows`` rows and ``max_broadcast_bytes`` of data;
otherwise the join is a shuffle join,
where adaptive execution splits a skewed (hot) key on the large side. Lookups computed
inside a query are left to adaptive execution, which measures them at run time and
converts the join to a broadcast only when they are small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bounds up to which a lookup side is copied to every worker.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def fits_broadcast(
    lookup: DataFrame,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> bool:
    """True when ``lookup`` has at most ``max_rows`` rows and about ``max_bytes`` of data.

    One aggregate over at most ``max_rows + 1`` rows measures both; a row's size is taken as
    the length of its JSON text, so long keys count for what they weigh.
    """
    measured = lookup.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*lookup.columns)))), F.lit(0))
        .alias("bytes"),
    ).first()
    return measured["rows"] <= max_rows and measured["bytes"] <= max_bytes


def lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """``big.join(lookup, on, how)``, broadcasting ``lookup`` only when its size is within bound."""
    if fits_broadcast(lookup, max_broadcast_rows, max_broadcast_bytes):
        lookup = F.broadcast(lookup)
    return big.join(lookup, on, how)
