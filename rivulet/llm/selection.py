"""Order statistics of a column without sorting it in one place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BINS = 4096
# Rows of the last bin that one task may sort.
_SORTED_ROWS = 100_000


def kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a finite double column; infinity for k < 1, -infinity beyond its rows.

    The range of values is cut into equal bins and only the bin that holds the k-th value is
    looked at further, until it has few rows or a single value.
    """
    if k < 1:
        return math.inf
    value = F.col(column)
    low, high, rows = table.agg(F.min(value), F.max(value), F.count(value)).first()
    if k > rows:
        return -math.inf
    while rows > _SORTED_ROWS and low < high:
        width = (high - low) / _BINS
        number = F.least(F.floor((value - F.lit(low)) / F.lit(width)), F.lit(_BINS - 1)) if width else F.lit(0)
        bins = (
            table.where(value.between(low, high))
            .groupBy(number.alias("bin"))
            .agg(F.count(value), F.min(value), F.max(value))
            .orderBy(F.desc("bin"))
            .collect()
        )
        for _, rows, low, high in bins:
            if k <= rows:
                break
            k -= rows
        if len(bins) == 1:
            break
    if low == high:
        return low
    return table.where(value.between(low, high)).orderBy(value.desc()).limit(k).agg(F.min(value)).first()[0]
