"""Reading texts inside tasks, and keeping intermediate tables, shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solstice.sources.stores import staging_path
from solstice.sources.tables import bounded_broadcast

# Bytes of text handled at once inside a task: small enough to stay in the processor's cache and to
# bound memory whatever the size of an Arrow batch. A single longer text is handled alone.
BLOCK_BYTES = 1 << 18

# Largest stored size of a table that is shipped to every task. It takes several times as much in memory,
# so this is well below what suits plain dimensions.
SHIPPED_BYTES = 8 << 20


def id_and_text(docs: DataFrame) -> DataFrame:
    """The two columns the operators read; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and not the work before it.
    """
    path = staging_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is (``left_semi``) or is not (``left_anti``) in ``ids``.

    A list of ids within the broadcast limit is shipped to the texts; a longer one is joined by
    shuffle. The id column is renamed first, so other columns of ``docs`` may have any name.
    """
    wanted = bounded_broadcast(ids.select(F.col("doc_id").alias("__wanted_id")), SHIPPED_BYTES)
    return docs.join(wanted, docs["doc_id"].eqNullSafe(F.col("__wanted_id")), how)


def blocks(batches: Iterator[pa.RecordBatch], limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of Arrow batches with a column ``text``, each with the UTF-8 bytes of its texts in one
    array and their offsets in it (one more than rows).

    Python workers outlive their tasks, so at the end the memory that Arrow keeps for later is given back.
    """
    for batch in batches:
        column = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
        ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
        row = 0
        while row < len(column):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
            yield batch.slice(row, stop - row), data[ends[row]: ends[stop]], ends[row: stop + 1] - ends[row]
            row = stop
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of the input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """64-bit hashes of any substrings of an array of bytes, in constant time each.

    Bytes become random 64-bit values, weighted by powers of an odd base; a running sum then gives
    every substring by one subtraction and one multiplication with the inverse power.
    """

    BASE = 0x9E3779B97F4A7C15
    _powers: tuple[np.ndarray, np.ndarray] | None = None

    def __init__(self, data: np.ndarray, table: np.ndarray):
        up, self.down = self._get_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * up[: len(data)], out=self.sums[1:])

    @classmethod
    def _get_powers(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if cls._powers is None or len(cls._powers[0]) < n:
            size = max(n, BLOCK_BYTES + 1)
            both = []
            for base in (cls.BASE, pow(cls.BASE, -1, 1 << 64)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                both.append(np.cumprod(steps))
            cls._powers = both[0], both[1]
        return cls._powers

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def byte_values(fold_case: bool = False) -> np.ndarray:
    """The fixed random value of each byte; with ``fold_case`` A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold_case:
        values[65:91] = values[97:123]
    return values
