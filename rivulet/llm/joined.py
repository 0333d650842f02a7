"""SHA-256 of values joined in order, one digest per key.

Rows are sorted by key and streamed through the hash, so a key's values are never held together:
a key with very many rows takes one task longer, but no more memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def joined_sha256(rows: DataFrame, key: str, order: Sequence[str], value: str, separator: str) -> DataFrame:
    """``key, sha256`` of ``rows``: the lowercase hex digest of each key's values (text, not null)
    in ``order``, with ``separator`` between them. Keys must not be null."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None

        def finished(keys: list, hashes: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(hashes, pa.string())], [key, "sha256"])

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            keys, hashes = [], []
            for this, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if running is not None and this == now:
                    running.update(between)
                else:
                    if running is not None:
                        keys.append(now)
                        hashes.append(running.hexdigest())
                    now, running = this, hashlib.sha256()
                running.update(text.encode())
            yield finished(keys, hashes)
        if running is not None:
            yield finished([now], [running.hexdigest()])

    between = separator.encode()
    in_order = rows.repartition(key).sortWithinPartitions(key, *order).select(key, value)
    return in_order.mapInArrow(digest, f"{key} {rows.schema[key].dataType.simpleString()}, sha256 string")
