"""Helpers that the corpus operators share: table reading, Arrow text as bytes, rolling hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.session import ship_package

#: Bytes of text that one vectorised step handles; a longer text is a step of its own. A step needs some hundred times as much memory.
STEP_BYTES = 1 << 18
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """Read one corpus table, a file or a folder of files, by Spark's own reader."""
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def text_steps(batches: Iterator[pa.RecordBatch], column: str = "text",
               limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        _, ends = text_buffer(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(ends, ends[first] + limit, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the n + 1 places where texts begin and end.

    A null text is empty.
    """
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


@lru_cache(maxsize=1)
def byte_codes() -> np.ndarray:
    """One fixed random 64-bit code for each byte value."""
    return np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=2)
def _powers(size: int, inverse: bool) -> np.ndarray:
    factor = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(size: int, inverse: bool = False) -> np.ndarray:
    """The base of the rolling hash, or its inverse, to the powers 0 to ``size`` - 1 at least."""
    return _powers(1 << max(16, (size - 1).bit_length()), inverse)[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that their order looks random."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes, modulo 2**64, of every prefix of ``data``."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_codes()[data] * powers(len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the spans [first, last), equal wherever the bytes are equal."""
    return mix((prefix[last] - prefix[first]) * powers(len(prefix), inverse=True)[first])


def broadcast_if_small(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` (stored, so cheap to count) marked for broadcast if there are at most ``most`` of them."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
